"""Names and raw schemas of the input tables. Dates are strings and monetary amounts are doubles."""

CLIENTS = "clientes"
OFFERS = "ofertas"
PREVIOUS_INVOICES = "facturas_mes_ant"
CURRENT_INVOICES = "facturas_mes_actual"
USAGE = "consumos_diarios"
CORRECTIONS = "correcciones_consumo"
MOVEMENTS = "movimientos_clientes"
USAGE_LINES = "ficheros_consumo"
INVOICE_MESSAGES = "mensajes_factura"

# Source tables for the monthly report. The other four are feeds that update or extend them.
CORE_TABLES = (CLIENTS, OFFERS, PREVIOUS_INVOICES, CURRENT_INVOICES, USAGE)

DATA = "consumo_datos_mb"
SMS = "sms_enviados"
MOBILE = "minutos_llamadas_movil"
LANDLINE = "minutos_llamadas_fijo"
MEASURES = (DATA, SMS, MOBILE, LANDLINE)

_CLIENT_ATTRIBUTE_TYPES = {
    "nombre": "string",
    "edad": "bigint",
    "sexo": "string",
    "provincia": "string",
    "pais": "string",
}
_INVOICE_COLUMN_TYPES = {
    "id_cliente": "bigint",
    "id_oferta": "bigint",
    "importe": "double",
    "fecha": "string",
}
_USAGE_COLUMN_TYPES = {
    "id_cliente": "bigint",
    **dict.fromkeys(MEASURES, "bigint"),
    "fecha": "string",
}

CLIENT_ATTRIBUTES = tuple(_CLIENT_ATTRIBUTE_TYPES)
LOCATION_COLUMNS = ("pais", "provincia")

COLUMNS = {
    CLIENTS: {"id_cliente": "bigint", **_CLIENT_ATTRIBUTE_TYPES},
    OFFERS: {"id_oferta": "bigint", "descripcion": "string", "importe": "double"},
    PREVIOUS_INVOICES: _INVOICE_COLUMN_TYPES,
    CURRENT_INVOICES: _INVOICE_COLUMN_TYPES,
    USAGE: _USAGE_COLUMN_TYPES,
    CORRECTIONS: {
        "id_correccion": "bigint",
        **_USAGE_COLUMN_TYPES,
        "anulado": "boolean",
        "emitido": "timestamp_ntz",
    },
    MOVEMENTS: {
        "id_movimiento": "bigint",
        "id_cliente": "bigint",
        "operacion": "string",
        "momento": "timestamp_ntz",
        **_CLIENT_ATTRIBUTE_TYPES,
    },
    USAGE_LINES: {"id_linea": "bigint", "fichero": "string", "linea": "string"},
    INVOICE_MESSAGES: {
        "id_mensaje": "bigint",
        "emitido": "timestamp_ntz",
        "cuerpo": "string",
    },
}


def schema_of(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
