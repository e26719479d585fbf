"""Star schema of the voyage warehouse: one fact table and four dimensions, including a role-playing date."""

from quaystar.model.spec import ForeignKey, Table

TEXT_LIMIT = 512
TEXT = f"varchar({TEXT_LIMIT})"

D_VESSEL = Table(
    "d_barco",
    {
        "idbarco": "bigint",
        "nome": TEXT,
        "tipo": TEXT,
        "tamanho": "decimal(10,2)",
        "pais": TEXT,
        "capacidadeteu": "int",
        "nomeempresa": TEXT,
    },
    key="idbarco",
    natural_key=("nome", "tipo", "capacidadeteu"),
)

# The feed limits ``sexo`` to 255 characters, but upper-casing can expand one character into three.
D_SKIPPER = Table(
    "d_condutor",
    {
        "idcondutor": "bigint",
        "nome": TEXT,
        "sexo": "varchar(765)",
        "idade": "int",
        "certificacao": TEXT,
    },
    key="idcondutor",
    natural_key=("nome", "idade", "certificacao"),
)

D_LOCATION = Table(
    "d_localizacao",
    {"idlocalizacao": "bigint", "cidade": TEXT, "pais": TEXT},
    key="idlocalizacao",
    natural_key=("cidade", "pais"),
)

D_DATE = Table(
    "d_tempo",
    {
        "idtempo": "bigint",
        "datacompleta": "date",
        "dia": "int",
        "mes": "int",
        "ano": "int",
        "trimestre": "int",
        "semestre": "int",
    },
    key="idtempo",
    natural_key=("datacompleta",),
)

VESSEL_FK = ForeignKey("d_barco_idbarco", D_VESSEL, "barco", required=True)
SKIPPER_FK = ForeignKey("d_condutor_idcondutor", D_SKIPPER, "condutor", required=True)
ORIGIN_FK = ForeignKey(
    "d_localizacao_idlocalizacao", D_LOCATION, "origem", required=True
)
DEPARTURE_FK = ForeignKey("d_tempo_partida", D_DATE, "partida", required=True)
ARRIVAL_FK = ForeignKey("d_tempo_chegada", D_DATE, "chegada", required=True)

MEMBER_FKS = (VESSEL_FK, SKIPPER_FK, ORIGIN_FK)
DATE_FKS = (DEPARTURE_FK, ARRIVAL_FK)

# ``teu_total`` is the vessel's capacity, not its cargo. ``estado_mar`` is a code: group by it, never sum it.
MEASURES = {
    "receita_taxas_eur": "decimal(12,2)",
    "num_contentores": "int",
    "peso_total_contentores_kg": "decimal(12,3)",
    "teu_total": "int",
    "duracao_viagem_horas": "decimal(10,2)",
    "estado_mar": "int",
    "distancia_km": "decimal(10,1)",
}

FACT = Table(
    "f_viagem",
    {
        "idviagem": "bigint",
        **{fk.column: "bigint" for fk in MEMBER_FKS + DATE_FKS},
        **MEASURES,
    },
    key="idviagem",
    links=MEMBER_FKS + DATE_FKS,
)

# Per-voyage totals from the legacy warehouse. Loads neither read nor modify them.
LEGACY_FACTS = Table(
    "legacy_facts",
    {
        "idviagem": "bigint",
        "receita_taxas_eur": "decimal(12,2)",
        "num_contentores": "int",
        "peso_total_contentores_kg": "decimal(12,3)",
    },
    key=FACT.key,
)

DIMENSIONS = (D_VESSEL, D_SKIPPER, D_LOCATION, D_DATE)
STAR_TABLES = (*DIMENSIONS, FACT)

CALENDAR_LEVELS = ("ano", "semestre", "trimestre", "mes", "dia")

# Sea states range from 1 (very calm) to 5 (stormy).
SEA_STATES = (1, 2, 3, 4, 5)
ROUGH_SEA_STATES = (4, 5)

# Maps the column names of the MySQL model to the fact table's columns, in MySQL column order.
MYSQL_FACT_LAYOUT = {
    "idviagem": "idviagem",
    **{measure: measure for measure in MEASURES},
    "d_tempo_idtempo": DEPARTURE_FK.column,
    ORIGIN_FK.column: ORIGIN_FK.column,
    "d_tempo_idtempo1": ARRIVAL_FK.column,
    SKIPPER_FK.column: SKIPPER_FK.column,
    VESSEL_FK.column: VESSEL_FK.column,
}
