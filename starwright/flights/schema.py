"""The ticket file schema and the star schema that tickets are loaded into."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.star import Dimension, Period, Role, Star, Table
from starwright.plans.warehouse import Warehouse
from starwright.sources.tables import read_table, string_schema, repartition_small_input

# The columns of a ticket file, in file order.
TICKET_COLUMNS = (
    "airline_code",
    "airline_name",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_datetime",
    "arrival_datetime",
    "booking_datetime",
    "duration_min",
    "delay_min",
    "status",
    "aircraft_type",
    "cabin_class",
    "seat",
    "passenger_id",
    "passenger_gender",
    "passenger_age",
    "passenger_nationality",
    "sales_channel",
    "payment_method",
    "ticket_price",
    "ticket_price_usd_est",
    "bags_total",
    "bags_checked",
)

# Raw tickets also carry ingestion metadata: a unique row id, a batch number and the time received.
DELIVERY_COLUMNS = ("row_id", "batch_no", "received_at", *TICKET_COLUMNS)
DELIVERY_SCHEMA = f"row_id bigint, batch_no int, received_at timestamp_ntz, {string_schema(TICKET_COLUMNS)}"

PRICE = "ticket_price_usd_est"
DURATION = "duration_min"
DELAY = "delay_min"

# Warehouse tables. Reports and dashboards depend on these names, types and lengths.
AIRLINES = Dimension(
    "dim_aerolinea",
    {
        "id_aerolinea": "bigint",
        "airline_code": "varchar(10)",
        "nombre_aerolinea": "varchar(100)",
    },
    key=("airline_code",),
)
PASSENGERS = Dimension(
    "dim_pasajero",
    {
        "id_pasajero": "bigint",
        "passenger_id": "varchar(50)",
        "genero": "varchar(10)",
        "edad": "int",
        "nacionalidad": "varchar(50)",
    },
    key=("passenger_id",),
)
CABINS = Dimension(
    "dim_cabina",
    {
        "id_cabina": "bigint",
        "clase": "varchar(50)",
        "aeronave": "varchar(50)",
        "asiento": "varchar(10)",
    },
    key=("clase", "aeronave", "asiento"),
)
CHANNELS = Dimension(
    "dim_canal",
    {"id_canal": "bigint", "canal_venta": "varchar(50)", "metodo_pago": "varchar(50)"},
    key=("canal_venta", "metodo_pago"),
)
AIRPORTS = Dimension(
    "dim_aeropuerto",
    {"id_aeropuerto": "bigint", "airport_code": "varchar(10)"},
    key=("airport_code",),
)
TIMES = Dimension(
    "dim_tiempo",
    {
        "id_tiempo": "bigint",
        "fecha": "date",
        "anio": "int",
        "trimestre": "int",
        "mes": "int",
        "dia": "int",
        "hora": "varchar(10)",
    },
    key=("fecha", "hora"),
    key_as_named={
        "instant": r"try_cast(string(fecha) || ' ' || regexp_substr(hora, r'\A\d\d:\d\d:\d\d\z') AS timestamp_ntz)"
    },
    derived={
        "fecha": "date(instant)",
        "anio": "year(instant)",
        "trimestre": "quarter(instant)",
        "mes": "month(instant)",
        "dia": "day(instant)",
        "hora": "substring(string(instant), 12, 8)",
    },
    ranged_by="fecha",
)

AIRLINE = Role(
    "id_aerolinea",
    AIRLINES,
    {"airline_code": "airline_code", "nombre_aerolinea": "airline_name"},
)
PASSENGER = Role(
    "id_pasajero",
    PASSENGERS,
    {
        "passenger_id": "passenger_id",
        "genero": "passenger_gender",
        "edad": "CAST(passenger_age AS INT)",
        "nacionalidad": "passenger_nationality",
    },
)
CABIN = Role(
    "id_cabina",
    CABINS,
    {"clase": "cabin_class", "aeronave": "aircraft_type", "asiento": "seat"},
)
CHANNEL = Role(
    "id_canal",
    CHANNELS,
    {"canal_venta": "sales_channel", "metodo_pago": "payment_method"},
)
ORIGIN = Role("id_aeropuerto_origen", AIRPORTS, {"airport_code": "origin_airport"})
DESTINATION = Role(
    "id_aeropuerto_destino", AIRPORTS, {"airport_code": "destination_airport"}
)
DEPARTURE = Role("id_fecha_salida", TIMES, {"instant": "departure_datetime"})
ARRIVAL = Role("id_fecha_llegada", TIMES, {"instant": "arrival_datetime"})
BOOKING = Role("id_fecha_reserva", TIMES, {"instant": "booking_datetime"})

ROLES = (
    AIRLINE,
    PASSENGER,
    CABIN,
    CHANNEL,
    ORIGIN,
    DESTINATION,
    DEPARTURE,
    ARRIVAL,
    BOOKING,
)
DATE_ROLES = {"departure": DEPARTURE, "arrival": ARRIVAL, "booking": BOOKING}
FOREIGN_KEYS = tuple(role.foreign_key for role in ROLES)
KEY_SOURCE_COLUMNS = tuple(
    role.sources[key_column]
    for role in ROLES
    for key_column in role.dimension.match_key
)

# Columns copied unchanged from the ticket to the fact table.
FACT_VALUES = {
    "flight_number": "varchar(20)",
    "status": "varchar(20)",
    PRICE: "double",
    DURATION: "double",
    DELAY: "double",
    "bags_total": "int",
    "bags_checked": "int",
}
FACTS = Table(
    "fact_vuelos",
    {"id_hecho": "bigint", **dict.fromkeys(FOREIGN_KEYS, "bigint"), **FACT_VALUES},
)

FLIGHT_STAR = Star(
    FACTS,
    ROLES,
    measures=(PRICE, DURATION, DELAY, "bags_total", "bags_checked"),
    lineage={"row_id": "bigint", "batch_no": "int"},
    period=Period("anio_salida", DEPARTURE["anio"], "year(departure_datetime)"),
)

# Queries accept a warehouse path, or an open warehouse when several must read the same snapshot.
Location = str | Warehouse


def open_warehouse(
    spark: SparkSession, location: Location, *, allow_new: bool = False
) -> Warehouse:
    """Open the flight warehouse at ``location``, or return it unchanged if it is already open."""
    if isinstance(location, Warehouse):
        return location
    return Warehouse.open(spark, location, FLIGHT_STAR, allow_new=allow_new)


def scan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw tickets from the folder's ``raw_flights`` table."""
    return read_table(spark, folder, "raw_flights", DELIVERY_COLUMNS)


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw tickets, repartitioning small inputs because parsing is expensive enough to use all cores."""
    return repartition_small_input(scan_tickets(spark, folder), "row_id")


def normalize_status() -> Column:
    """Return the ``status`` column in uppercase, with trailing spaces removed."""
    return F.upper(F.rtrim("status"))


def was_flown() -> Column:
    """Return a condition matching facts whose status is neither null nor cancelled."""
    return normalize_status() != "CANCELLED"
