"""Column names, types and labels for shopping events and the star schema that stores them."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
WIDE_ID = DecimalType(38, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The nine fields of a shopping event, in message order.
EVENT_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
OPTIONAL_MESSAGE_KEYS = ("category_id", "category_code", "brand")
MAX_TYPE_LENGTH = 50

# Event types, their warehouse labels, and the placeholders for unknown values.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
INTERACTION_LABELS = {VIEW: "visualizacion", CART: "carrito", PURCHASE: "compra"}
UNKNOWN_INTERACTION = "desconocido"
NO_BRAND = "sin_marca"
NO_CATEGORY = "sin_categoria"

# Price bands, each with its exclusive upper bound.
PRICE_BANDS = (("barato", 50), ("medio", 200))
TOP_PRICE_BAND = "alto"

# Star schema tables and their columns.
PRODUCTS = "dim_productos"
USERS = "dim_usuarios"
FACTS = "fact_eventos"
CATEGORY_LEVELS = ("categoria_principal", "subcategoria", "tipo_producto")

PRODUCT_SCHEMA = columns(
    product_id=BIGINT,
    category_id=WIDE_ID,
    category_code=TEXT,
    categoria_principal=TEXT,
    subcategoria=TEXT,
    tipo_producto=TEXT,
    brand=TEXT,
    brand_clean=TEXT,
    price=PRICE,
    rango_precio=TEXT,
)
USER_SCHEMA = columns(user_id=BIGINT)
FACT_SCHEMA = columns(
    evento_id=BIGINT,
    event_time=TIME,
    event_type=TEXT,
    tipo_interaccion=TEXT,
    es_compra=INT,
    product_id=BIGINT,
    user_id=BIGINT,
    user_session=TEXT,
    price=PRICE,
    origen_flujo=TEXT,
)
STAR_SCHEMAS = {PRODUCTS: PRODUCT_SCHEMA, USERS: USER_SCHEMA, FACTS: FACT_SCHEMA}
PRIMARY_KEYS = {PRODUCTS: "product_id", USERS: "user_id", FACTS: "evento_id"}

# Two facts are duplicates when they match on all of these columns.
EVENT_DEDUP_KEYS = (
    "event_time",
    "event_type",
    "product_id",
    "user_id",
    "user_session",
    "price",
)

# Topic messages, and the two quarantine tables that store rejected input unmodified.
MESSAGE_SCHEMA = columns(
    msg_partition=INT, msg_offset=BIGINT, appended_at=TIME, payload=BinaryType()
)
REJECTED_ROWS = "rejected_rows"
REJECTED_MESSAGES = "rejected_messages"
QUARANTINE_SCHEMAS = {
    REJECTED_ROWS: columns(
        file_name=TEXT, reason=TEXT, **dict.fromkeys(EVENT_FIELDS, TEXT)
    ),
    REJECTED_MESSAGES: columns(
        msg_partition=INT, msg_offset=BIGINT, reason=TEXT, payload=BinaryType()
    ),
}

LOADED_FILES = "loaded_files"
LOADED_FILE_SCHEMA = columns(digest=TEXT, file_name=TEXT, stamp=TEXT)
