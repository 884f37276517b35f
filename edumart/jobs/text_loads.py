"""Load batches whose numbers and datetimes arrive as strings, either all-or-nothing or with a quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edumart import schemas
from edumart.functions.casts import try_cast_to_schema, invalid_columns
from edumart.functions.spellings import normalize_datetime_columns
from edumart.jobs.core import get_star_table
from edumart.operators.frames import create_report_df, union_with_label
from edumart.plans.star import join_course_id
from edumart.session import run_concurrently
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.scratch import Scratch
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer

ATTEMPT_REPORT_SCHEMA = schemas.columns(
    attempt=schemas.INTEGER,
    input_rows=schemas.COUNT,
    invalid_rows=schemas.COUNT,
    committed=schemas.BOOLEAN,
    rows_after=schemas.COUNT,
)


class LoadValidationError(ValueError):
    """Raised when an entire batch is rejected because it contains values that cannot be cast."""

    def __init__(self, input_rows: int, invalid_rows: int):
        super().__init__(
            f"{invalid_rows} of {input_rows} rows hold values that cannot be cast"
        )
        self.input_rows = input_rows
        self.invalid_rows = invalid_rows


def validate_and_count(rows: DataFrame, schema: StructType) -> int:
    """Return the row count. Raises `LoadValidationError` if any row cannot be cast to `schema`."""
    input_rows, invalid_rows = rows.agg(
        F.count("*"), F.count(invalid_columns(rows, schema))
    ).first()
    if invalid_rows:
        raise LoadValidationError(input_rows, invalid_rows)
    return input_rows


def append_strictly(
    core: Layer, name: str, rows: DataFrame, load: Load | None = None
) -> int:
    """Append all `rows` to a star table, or raise `LoadValidationError`.

    Returns the number of rows appended, which is 0 if `load` was already committed.
    """
    table = get_star_table(core, name)
    appended_count = (
        0
        if table.has_taken(load)
        else validate_and_count(rows, schemas.STAR_TABLES[name])
    )
    table.append(rows, load)
    return appended_count


def append_with_quarantine(core: Layer, name: str, rows: DataFrame, load: Load) -> None:
    """Append valid rows to a star table and invalid rows to `<name>_quarantine`.

    Quarantined rows keep their original text and list their `bad_columns`. After a failure between the two
    writes, a retry with the same `load` performs only the missing write.
    """
    _complete_pending_replay(core, name)
    with Scratch(core.spark) as scratch:
        validated_df = scratch.keep(
            rows.withColumn(
                "bad_columns", invalid_columns(rows, schemas.STAR_TABLES[name])
            )
        )
        is_valid = F.col("bad_columns").isNull()
        rows_by_table = {
            get_star_table(core, name): validated_df.filter(is_valid).drop(
                "bad_columns"
            ),
            core.table(f"{name}_quarantine"): validated_df.filter(~is_valid),
        }
        run_concurrently(
            core.spark,
            lambda table: table.append(rows_by_table[table], load),
            rows_by_table,
        )


def replay_quarantine(
    core: Layer, name: str, datetime_formats: Sequence[str] = ()
) -> DataFrame:
    """Load the quarantined rows of a star table that become valid with the additional `datetime_formats`.

    Returns all previously quarantined rows, cast to the schema, with a `status` of `recovered` or `quarantined`.
    The latter stay in quarantine with their original text. The formats are persisted before any row is moved,
    so an interrupted replay is completed by the next call or load, and no row is lost or loaded twice.
    """
    _complete_pending_replay(core, name)
    quarantine = core.table(f"{name}_quarantine")
    validated_df = _revalidate_rows(
        quarantine.read(), schemas.STAR_TABLES[name], datetime_formats
    )
    quarantine.annotate(
        {"replay": quarantine.version().number, "spellings": list(datetime_formats)}
    )
    _complete_pending_replay(core, name)
    status = (
        F.when(F.col("bad_columns").isNull(), "recovered")
        .otherwise("quarantined")
        .alias("status")
    )
    return try_cast_to_schema(
        validated_df.select("respelled.*", status), schemas.STAR_TABLES[name]
    )


def get_load_outcome(core: Layer, name: str) -> DataFrame:
    """Return a star table's `loaded` and `quarantined` rows, with invalid values as null."""
    schema = schemas.STAR_TABLES[name]
    quarantined_df = try_cast_to_schema(core.read(f"{name}_quarantine"), schema)
    outcome_df = union_with_label(
        "status", {"loaded": core.read(name), "quarantined": quarantined_df}
    )
    return outcome_df.select(*schema.names, "status", "bad_columns")


def load_users_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed accounts into the user dimension and return every row with its load status."""
    core = Layer.scratch(spark)
    append_with_quarantine(
        core, "dim_user", read_table(spark, data_dir, "users_text"), Load("users_text")
    )
    return get_load_outcome(core, "dim_user")


def load_views_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed views into the view fact and return the load status of those that match a lesson."""
    core = Layer.scratch(spark)
    views = join_course_id(
        *read_tables(spark, data_dir, "lesson_views_text", "lessons")
    )
    append_with_quarantine(core, "fact_lesson_views", views, Load("lesson_views_text"))
    return get_load_outcome(core, "fact_lesson_views").drop("bad_columns")


def strict_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three strict loads of the user dimension: typed rows, all text rows and only valid text rows."""
    core, (users, users_text) = Layer.scratch(spark), read_tables(
        spark, data_dir, "users", "users_text"
    )
    valid_users_text = users_text.filter(
        invalid_columns(users_text, schemas.DIM_USER).isNull()
    )
    report_rows = []
    for attempt, batch_df in enumerate((users, users_text, valid_users_text), start=1):
        try:
            outcome = append_strictly(core, "dim_user", batch_df), 0, True
        except LoadValidationError as error:
            outcome = error.input_rows, error.invalid_rows, False
        report_rows.append((attempt, *outcome, core.read("dim_user").count()))
    return create_report_df(spark, report_rows, ATTEMPT_REPORT_SCHEMA)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    date_format: str = "DD.MM.YYYY",
    timestamp_format: str = "DD/MM/YYYY HH:MM",
) -> DataFrame:
    """Replay quarantined accounts and views with one extra datetime format each, and return their statuses."""
    core = Layer.scratch(spark)
    users, views, lessons = read_tables(
        spark, data_dir, "users_text", "lesson_views_text", "lessons"
    )
    load_specs = {
        "users_text": ("dim_user", users, date_format),
        "lesson_views_text": (
            "fact_lesson_views",
            join_course_id(views, lessons),
            timestamp_format,
        ),
    }

    def load_and_replay(source_table: str) -> DataFrame:
        target_table, batch_df, datetime_format = load_specs[source_table]
        append_with_quarantine(core, target_table, batch_df, Load(source_table))
        return replay_quarantine(core, target_table, [datetime_format])

    return union_with_label(
        "source_table", run_concurrently(spark, load_and_replay, load_specs)
    ).select(
        "source_table",
        "user_id",
        "registration_date",
        "lesson_id",
        "course_id",
        "viewed_at",
        "status",
    )


def _revalidate_rows(
    quarantined_df: DataFrame, schema: StructType, datetime_formats: Sequence[str]
) -> DataFrame:
    """Return each row as `original` and normalized (`respelled`) structs, with the latter's `bad_columns`."""
    normalized_df = quarantined_df.withColumns(
        {
            "original": F.struct("*"),
            **normalize_datetime_columns(quarantined_df, schema, datetime_formats),
        }
    )
    bad_columns = invalid_columns(normalized_df, schema).alias("bad_columns")
    return normalized_df.select(
        "original", F.struct(*schema.names).alias("respelled"), bad_columns
    )


def _complete_pending_replay(core: Layer, name: str) -> None:
    """If a replay is pending, move the rows that it recovers from quarantine to the star table."""
    quarantine = core.table(f"{name}_quarantine")
    if replay_state := quarantine.version().properties:
        validated_df = _revalidate_rows(
            quarantine.read(), schemas.STAR_TABLES[name], replay_state["spellings"]
        )
        is_valid = F.col("bad_columns").isNull()
        get_star_table(core, name).append(
            validated_df.filter(is_valid).select("respelled.*"),
            Load("replay", replay_state["replay"]),
        )
        updated_row = (
            F.col("original")
            .withField("bad_columns", F.col("bad_columns"))
            .alias("row")
        )
        quarantine.replace(
            validated_df.filter(~is_valid).select(updated_row).select("row.*"),
            properties={},
        )
