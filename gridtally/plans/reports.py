"""Reports over results, stores, lookup collections and what could not be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.operators.exports import with_row_key
from gridtally.operators.lines import lines_directly_in
from gridtally.operators.readings import parse_lines, rejected_lines
from gridtally.operators.status_store import latest_result_per_key, status_rows
from gridtally.plans.files import DROP_DIR
from gridtally.plans.landed import landed_results, sink_document_append
from gridtally.sources.topics import topic_names
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

TOP_METERS = 10
PROFILED_COLLECTIONS = "tariffs,meter_users,nation,tariffs"
STATUS_FIELDS = ["meter_id", "tariff", "timestamp", "meter_usage", "zip_code", "exceed_status"]
RESULT_DOCUMENT = ("meter_id int, tariff string, timestamp string, meter_usage int, zip_code int, "
                   "u_price double, avg_price double, exceed_status string")


def registered_users(meter_users: DataFrame) -> DataFrame:
    """``meter_id, users``: the distinct user texts of each meter, in byte order.

    Ids may have spaces around them and leading zeros.  Ids that aren't numbers
    belong to no meter.
    """
    digits = F.trim("meter_id")
    number = F.regexp_replace(digits, r"\A0+(?=[0-9])", "").try_cast("int")
    return (meter_users.where(digits.rlike(r"\A[0-9]+\z") & F.col("user_info").isNotNull())
            .select(number.alias("meter_id"), "user_info").where("meter_id IS NOT NULL")
            .groupBy("meter_id").agg(F.sort_array(F.collect_set("user_info")).alias("users")))


def meter_cost_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: readings, usage, cost, how often it exceeded its zip's average, and its users.

    A reading that was delivered again in a later batch counts once, from its first batch.
    """
    once = (landed_results(spark, tables_dir).groupBy("seq")
            .agg(F.min_by(F.struct("meter_id", "meter_usage", "u_price", "exceed_status"), "batch_id").alias("r")))
    totals = (once.select("r.*").groupBy("meter_id")
              .agg(F.count("*").alias("readings"), F.sum("meter_usage").alias("total_usage"),
                   F.sum("u_price").alias("total_cost"),
                   F.count_if(F.col("exceed_status") == "Y").alias("flagged")))
    users = registered_users(read_table(spark, tables_dir, "meter_users"))
    return totals.join(users, "meter_id", "left").withColumn(
        "users", F.coalesce("users", F.array().cast("array<string>")))


def top_exceeders(documents: DataFrame, most: int = TOP_METERS) -> DataFrame:
    """Per zip code, the meters with most flagged result documents, lower ids first between equals."""
    parsed = documents.select(F.from_json("meter_data", RESULT_DOCUMENT).alias("d")).select("d.*")
    flagged = (parsed.where("exceed_status = 'Y'").groupBy("zip_code", "meter_id")
               .agg(F.count("*").alias("flagged"), F.sum("u_price").alias("flagged_cost")))
    order = Window.partitionBy("zip_code").orderBy(F.desc("flagged"), "meter_id")
    return (flagged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("zip_code", "rank", "meter_id", "flagged", "flagged_cost"))


def top_exceeders_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code, the ten meters that most often cost more than average, from the stored documents."""
    return top_exceeders(sink_document_append(spark, tables_dir))


def reconcile(results: DataFrame, cells: DataFrame) -> DataFrame:
    """Row keys on which result rows and the stored status cells disagree, and how."""
    expected = latest_result_per_key(with_row_key(results)).select("row_key", F.struct(*STATUS_FIELDS).alias("e"))
    stored = status_rows(cells).select("row_key", F.struct(*STATUS_FIELDS).alias("s"))
    changed = reduce(lambda a, b: a | b, (~F.col(f"e.{f}").eqNullSafe(F.col(f"s.{f}")) for f in STATUS_FIELDS))
    difference = (F.when(F.col("s").isNull(), "not_stored").when(F.col("e").isNull(), "no_result")
                  .when(changed, "changed"))
    return (expected.join(stored, "row_key", "full").withColumn("difference", difference)
            .where("difference IS NOT NULL")
            .select("row_key", "difference", F.col("e.exceed_status").alias("expected_status"),
                    F.col("s.exceed_status").alias("stored_status")))


def reconcile_status_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys on which the status store and the landed readings' results disagree."""
    return reconcile(landed_results(spark, tables_dir), read_table(spark, tables_dir, "status_cells"))


def file_report(lines: DataFrame, quarantine: str) -> DataFrame:
    """Per file: lines read, empty, valid and rejected, and the first rejected one.

    ``lines`` has ``file_path, line_no, value``, from a table or from a live
    directory.  Rejected lines are written to ``quarantine`` with the reason.
    """
    parsed = parse_lines(lines)
    empty = F.col("value") == ""
    rejected_lines(parsed.where(~F.coalesce(empty, F.lit(False)))).select(
        "file_path", "line_no", "value", "reason").write.mode("errorifexists").parquet(quarantine)
    rejected = ~F.col("valid") & ~F.coalesce(empty, F.lit(False))
    return parsed.groupBy("file_path").agg(
        F.count("*").alias("lines"), F.count_if(empty).alias("empty_lines"),
        F.count_if("valid").alias("valid_lines"), F.count_if(rejected).alias("rejected_lines"),
        F.min(F.when(rejected, F.col("line_no"))).alias("first_rejected"))


def drop_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report of the drop directory, one row per file."""
    lines = lines_directly_in(read_table(spark, tables_dir, "meter_files"), DROP_DIR)
    return file_report(lines, f"{new_run_dir(spark, 'drop_file_report')}/quarantine")


def faulty_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and reason: how many messages can't be parsed, and where and when they lie.

    The faulty messages are set aside first, and the report reads them there.
    """
    quarantine = f"{new_run_dir(spark, 'faulty_message_report')}/quarantine"
    rejected_lines(parse_lines(read_table(spark, tables_dir, "topic_messages"))).select(
        "topic", "kafka_partition", "kafka_offset", "ingest_ts", "value", "reason").write.parquet(quarantine)
    return (spark.read.parquet(quarantine).groupBy("topic", "kafka_partition", "reason")
            .agg(F.count_distinct("kafka_offset").alias("messages"),
                 F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                 F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts")))


def profile_fields(collection: DataFrame, name: str) -> DataFrame:
    """``collection, field, rows, nulls, distinct_values`` of each field, counted exactly."""
    spark = collection.sparkSession
    fields = spark.createDataFrame([(name, field) for field in collection.columns], "collection string, field string")
    values = {field: F.hex(f"`{field}`") if kind == "binary" else F.col(f"`{field}`").cast("string")
              for field, kind in collection.dtypes}
    cells = collection.select(F.explode(F.array(*(
        F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in values.items())))
        .alias("c")).select("c.*")
    per_value = cells.groupBy("field", "value").agg(F.count("*").alias("rows"))
    profile = per_value.groupBy("field").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    return fields.join(profile, "field", "left").select(
        "collection", "field", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("rows", "nulls", "distinct_values")))


def lookup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every field of the named lookup collections, each registered under its name."""
    profiles = []
    for name in topic_names(PROFILED_COLLECTIONS):
        collection = read_table(spark, tables_dir, name)
        collection.createOrReplaceTempView(name)
        profiles.append(profile_fields(collection, name))
    return reduce(DataFrame.unionByName, profiles)
