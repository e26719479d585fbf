"""Definitions of the seven normalised tables in the port's operational system."""

from quaystar.model.spec import ForeignKey, Table

# The status of a completed voyage, and the lower-cased city of the port that the warehouse serves.
COMPLETED = "concluida"
HOME_PORT = "figfoz"

PORTS = Table(
    "localizacao",
    {"idlocalizacao": "bigint", "cidade": "string", "pais": "string"},
    key="idlocalizacao",
)

COMPANIES = Table(
    "empresabarco",
    {"idempresabarco": "bigint", "nomeempresabarco": "string"},
    key="idempresabarco",
)

VESSEL_COMPANY_FK = ForeignKey("empresabarco_idempresabarco", COMPANIES)

VESSELS = Table(
    "barco",
    {
        "idbarco": "bigint",
        "nomebarco": "string",
        "tipobarco": "string",
        "tamanhobarco": "decimal(10,2)",
        "paisbarco": "string",
        "capacidadeteu": "int",
        "empresabarco_idempresabarco": "bigint",
    },
    key="idbarco",
    links=(VESSEL_COMPANY_FK,),
)

SKIPPERS = Table(
    "condutor",
    {
        "idcondutor": "bigint",
        "nomecondutor": "string",
        "idadecondutor": "int",
        "certificacao": "string",
    },
    key="idcondutor",
)

ORIGIN_PORT_FK = ForeignKey("localizacao_idlocalizacao", PORTS, "origem")
DESTINATION_PORT_FK = ForeignKey("localizacao_idlocalizacao1", PORTS, "destino")
VOYAGE_VESSEL_FK = ForeignKey("barco_idbarco", VESSELS)
VOYAGE_SKIPPER_FK = ForeignKey("condutor_idcondutor", SKIPPERS)

VOYAGES = Table(
    "viagem",
    {
        "idviagem": "bigint",
        "datapartida": "timestamp_ntz",
        "datachegada": "timestamp_ntz",
        "status": "string",
        "localizacao_idlocalizacao": "bigint",
        "localizacao_idlocalizacao1": "bigint",
        "barco_idbarco": "bigint",
        "condutor_idcondutor": "bigint",
    },
    key="idviagem",
    links=(ORIGIN_PORT_FK, DESTINATION_PORT_FK, VOYAGE_VESSEL_FK, VOYAGE_SKIPPER_FK),
)

VOYAGE_FK = ForeignKey("viagem_idviagem", VOYAGES)

CONTAINERS = Table(
    "contentores",
    {
        "idcontentor": "bigint",
        "viagem_idviagem": "bigint",
        "pesocontentor": "decimal(12,3)",
    },
    key="idcontentor",
    links=(VOYAGE_FK,),
)

FEES = Table(
    "taxas", {"viagem_idviagem": "bigint", "valor": "decimal(12,2)"}, links=(VOYAGE_FK,)
)

OPERATIONAL_TABLES = (VOYAGES, PORTS, VESSELS, COMPANIES, SKIPPERS, CONTAINERS, FEES)
