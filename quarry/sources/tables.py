"""Declared schemas of the subscription-service tables and a reader for them.

Readers never infer: each table is read with the schema below, so a file with a
missing column yields NULLs rather than a different schema, and text columns of
the raw feeds stay text until a parser types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(("country_id", _L), ("country_name", _S)),
    "invoice_items": _schema(("invoice_item_id", _L), ("invoice_item", _S)),
    "subscribers": _schema(
        ("customer_id", _L), ("last_name", _S), ("first_name", _S), ("dob", _S),
        ("city", _S), ("state", _S), ("country_id", _L), ("gender", _S)),
    "invoices": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("invoice_item_id", _L),
        ("invoice_date", T.DateType())),
    "streams": _schema(
        ("customer_id", _L), ("stream_id", _L), ("date", T.DateType()),
        ("subscription_stopped", _I)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("timestamp", _L)),
    # The prediction log is read as the service wrote it: every column is text.
    "prediction_log": _schema(
        ("unique_id", _S), ("timestamp", _S), ("y_pred", _S), ("y_proba", _S),
        ("query", _S), ("x_shape", _S), ("model_version", _S), ("runtime", _S)),
    "outcomes": _schema(("unique_id", _S), ("y_true", _I), ("observed_at", _TS_NTZ)),
    # Station feed: readings are text with suspect flags and markers.
    "weather_hourly": _schema(
        ("station", _S), ("observed_at", _TS_NTZ), ("hourly_wind_speed", _S),
        ("hourly_wind_direction", _S), ("hourly_station_pressure", _S),
        ("hourly_precip", _S), ("hourly_relative_humidity", _S),
        ("hourly_dry_bulb_temp_c", _S), ("hourly_pressure_tendency", _I),
        ("elevation", _D)),
    "listings": _schema(
        ("room_id", _L), ("host_id", _L), ("room_type", _S), ("neighborhood", _S),
        ("reviews", _I), ("overall_satisfaction", _D), ("accommodates", _I),
        ("bedrooms", _D), ("price", _D), ("minstay", _D), ("latitude", _D),
        ("longitude", _D), ("last_modified", _TS_NTZ)),
    "venue_responses": _schema(
        ("response_id", _L), ("neighborhood", _S), ("latitude", _D), ("longitude", _D),
        ("radius", _I), ("requested_at", _TS_NTZ), ("body", _S)),
    "survey_answers": _schema(
        ("respondent_id", _L), ("topic", _S), ("answer", _S), ("answered_at", _TS_NTZ)),
    "lexicon": _schema(("form", _S), ("lemma", _S)),
    "area_pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "images": _schema(
        ("image_id", _L), ("pixels", T.ArrayType(T.FloatType(), True)),
        ("embedding", T.ArrayType(T.FloatType(), True)), ("label", _I)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    declared = schema or SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).streams``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
