"""The telemetry data model: table schemas, the signal catalogue and fleet constants."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Heaters use 32 consecutive base addresses; the first is a module's main unit.
MAIN_BASE_ADDRESS = 4736
HEATER_ADDRESS_COUNT = 32

# ID prefix of cloud writes. IDs sent by devices sort before it.
CLOUD_PREFIX = "CLOUD"

# Separator between the owner and the address in a map point label.
LABEL_SEPARATOR = "</br>"

# Device view defaults: days shown, signal charted and maximum reports per device.
TRAILING_DAYS = 42
DEFAULT_SIGNAL = "comp_rly"
HISTORY_CAP = 600_000

MODULE_KEYS = ("mac_address",)
SERIES_KEYS = ("mac_address", "device_base_address")
TIME_ORDER = ("event_time", "record_id")

# Signals reported by a heater, grouped by category.
DISCRETE_STATES = (
    "comp_rly",
    "heatctrl",
    "fan_ctrl",
    "whtrenab",
    "whtrcnfg",
    "whtrmode",
    "shutoffv",
    "shutopen",
    "shutclos",
    "unittype",
)
NUMERIC_STATES = ("whtrsetp", "anodests", "hotwater")
IDENTITIES = ("loelsize", "upelsize", "sw_versn", "prodsern", "proddesc", "prodmodn")
MEASUREMENTS = (
    "suctiont",
    "disctemp",
    "i_rmsval",
    "seccount",
    "ambientt",
    "evaptemp",
    "exactual",
    "lohtrtmp",
    "uphtrtmp",
    "powrwatt",
    "totalkwh",
    "anodea2d",
)
COUNTERS = ("hrshifan", "hrslofan", "hrslohtr", "hrsuphtr", "hrs_comp")
ALARM_PREFIX = "alarm_"
ALARM_REGISTERS = ("alarm_01", "alarm_02", "alarm_03", "alarm_04")

STATES = (*DISCRETE_STATES, *NUMERIC_STATES)
MEASURED = (*MEASUREMENTS, *COUNTERS)
SIGNALS = (
    *DISCRETE_STATES,
    "dresover",
    *NUMERIC_STATES,
    *IDENTITIES,
    *MEASURED,
    *ALARM_REGISTERS,
)

# Signals charted together in device view panels, and signals a user can select individually.
TEMPERATURES = ("lohtrtmp", "uphtrtmp", "ambientt", "evaptemp", "suctiont", "disctemp")
PANELS = {
    "temperature": TEMPERATURES,
    "operations": ("comp_rly", "heatctrl", "fan_ctrl", "shutoffv", "hotwater"),
    "config": ("whtrcnfg", "whtrenab", "whtrmode"),
}
PANEL_SIGNALS = tuple(signal for signals in PANELS.values() for signal in signals)
CONTROLS = (
    "comp_rly",
    "heatctrl",
    "fan_ctrl",
    "whtrcnfg",
    "whtrenab",
    "whtrmode",
    "shutoffv",
    "dresover",
)
NUMERIC_SIGNALS = (*NUMERIC_STATES, *MEASUREMENTS, "hrslohtr")
SELECTABLE = (*CONTROLS, *NUMERIC_SIGNALS)

# Envelope columns dropped from query results and from ingested dumps, respectively.
QUERY_ENVELOPE = ("record_id", "transaction_id", "serial_number", "cloud2_account_id")
DUMP_ENVELOPE = ("cloud2_account_id", "syscloud")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


TELEMETRY_SCHEMA = StructType(
    _fields(StringType(), "record_id", "mac_address")
    + _fields(IntegerType(), "device_base_address")
    + _fields(StringType(), "timestamp_text", "transaction_id")
    + _fields(StringType(), "serial_number", "cloud2_account_id", "syscloud")
    + _fields(IntegerType(), *DISCRETE_STATES, "dresover")
    + _fields(DoubleType(), *NUMERIC_STATES)
    + _fields(StringType(), *IDENTITIES)
    + _fields(DoubleType(), *MEASURED)
    + _fields(StringType(), *ALARM_REGISTERS)
)
REPORT_COLUMNS = tuple(TELEMETRY_SCHEMA.names)

# Maps each column to its source field in a JSON or BSON report document.
DOCUMENT_FIELDS = {column: column.upper() for column in REPORT_COLUMNS} | {
    "record_id": "_id",
    "mac_address": "mac_address",
    "device_base_address": "device_base_address",
    "timestamp_text": "timestamp",
    "transaction_id": "transactionId",
    "serial_number": "serial_number",
    "cloud2_account_id": "cloud2_account_id",
}

DEVICES_SCHEMA = StructType(
    _fields(StringType(), "mac_address")
    + _fields(DoubleType(), "lat", "lon")
    + _fields(StringType(), "user_email")
)

# Key of the entries array in a registry file, and the mapping from column to entry field.
REGISTRY_ARRAY = "field_test_user_info"
REGISTRY_FIELDS = {
    "mac_address": "mac_address",
    "lat": "lat",
    "lon": "long",
    "user_email": "user",
}

REPORT_MESSAGES_SCHEMA = StructType(
    _fields(LongType(), "message_id")
    + _fields(TimestampType(), "received_at")
    + _fields(StringType(), "payload")
)
HISTORY_REQUESTS_SCHEMA = StructType(
    _fields(LongType(), "request_id")
    + _fields(TimestampType(), "requested_at")
    + _fields(StringType(), "mac_address", "signal_name", "start_date", "end_date")
)
MAP_SELECTIONS_SCHEMA = StructType(
    _fields(LongType(), "selection_id")
    + _fields(
        StructType(_fields(DoubleType(), "south", "north", "west", "east")), "bounds"
    )
    + _fields(ArrayType(StringType()), "point_labels")
)
_FILE_FIELDS = _fields(StringType(), "file_name") + _fields(
    TimestampType(), "modified_at"
)

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "report_messages": REPORT_MESSAGES_SCHEMA,
    "dump_files": StructType(_FILE_FIELDS + _fields(BinaryType(), "file_bytes")),
    "devices": DEVICES_SCHEMA,
    "registry_files": StructType(_FILE_FIELDS + _fields(StringType(), "file_text")),
    "history_requests": HISTORY_REQUESTS_SCHEMA,
    "map_selections": MAP_SELECTIONS_SCHEMA,
}
