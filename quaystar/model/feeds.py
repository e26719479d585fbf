"""CSV feed definitions: voyages reported by agents, and sea reports that enrich loaded voyages."""

from decimal import Decimal

from quaystar.model.spec import Feed, Table
from quaystar.model.star import TEXT

# Exchange rate: euros per unit of the currency in which agents report fees.
EURO_RATE = Decimal("0.86")

# Defaults for vessels that appear only in the feed: a placeholder company and a size range in metres.
UNKNOWN_COMPANY = "Empresa Desconhecida (csv)"
VESSEL_SIZE_RANGE = (70, 400)

# Substrings of sea-state labels mapped to their codes. Order matters: the first match is used.
SEA_STATE_LABELS = (
    ("muito calmo", 1),
    ("calmo", 2),
    ("moderado", 3),
    ("agitado", 4),
    ("tempest", 5),
)

VOYAGE_FEED = Feed(
    "voyage_feed",
    {
        "idviagem": "bigint",
        "datapartida": "date",
        "datachegada": "date",
        "taxa": "decimal(12,2)",
        "numerocontentores": "int",
        "peso": "decimal(12,3)",
        "capacidadeteu": "int",
        "nomebarco": TEXT,
        "tipobarco": TEXT,
        "nomecondutor": TEXT,
        "idadecondutor": "int",
        "certificacao": TEXT,
        "sexo": "varchar(255)",
        "cidade_origem": TEXT,
        "pais_origem": TEXT,
    },
    key="idviagem",
    separator=";",
    rates={"taxa": EURO_RATE},
)

ENRICHMENT_FEED = Feed(
    "enrichment_feed",
    {"id_viagem": "bigint", "estado_mar": "string", "distancia_km": "decimal(10,1)"},
    key="id_viagem",
    separator=",",
)

# Archive of raw feed files, one file per row. ``feed`` holds a value from ``FILE_KINDS``.
FILE_ARCHIVE = Table(
    "feed_files",
    {"file_no": "bigint", "feed": "string", "content": "string"},
    key="file_no",
)
FILE_KINDS = {VOYAGE_FEED: "voyage", ENRICHMENT_FEED: "enrichment"}
