"""The lake: routing schemaless records to tables whose schemas evolve, and compaction.

Sink records are JSON objects naming their destination in a ``table`` field.  A
record is routed when that field is a safe table name; otherwise it goes to the
rejects table with a reason.  Each table's schema grows with the records: the JSON
kind of a value, nested ones included, is fixed by its first non-null occurrence (in
record order), and its column appears with it.  Older files simply lack new fields,
so readers using the stored, merged schema see null for them.

Keys that differ only in case get columns of their own: the later one's name takes a
number (``text``, then ``Text_2``), so tables read alike in every session.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.sources import records
from chanscope.sources.state import write_snapshot

SINK_TOPICS = ["collected_metadata", "collected_comments", "sync"]
SAFE_TABLE_NAME = r"^[a-z][a-z0-9_]*\z"  # \z: a final line break is no part of a name
ROUTE_FIELD = "table"
ORDER = ["ts", "partition", "offset"]
ELEMENT = "*"  # stands for the elements of a list in the path of a value
COLUMN_TYPES = {"string": "string", "integer": "bigint", "fraction": "double", "boolean": "boolean"}
KINDS_SCHEMA = "table_name string, path array<string>, kind string, batch bigint, ts timestamp, partition int, offset bigint"


def classify(recs: DataFrame, route_field: str = ROUTE_FIELD) -> DataFrame:
    """Adds ``table_name`` and ``reason`` (null when routable) to each record.

    Reasons: ``malformed`` (null or not a JSON object), ``no_table`` (the route
    field is missing, null or not text) and ``unsafe_table`` (not a safe name).
    """
    doc = records.parse(F.col("value"))
    kind = F.schema_of_variant(F.try_variant_get(doc, f"$.{route_field}", "variant"))
    name = F.try_variant_get(doc, f"$.{route_field}", "string")
    reason = (
        F.when(~records.is_object(doc), F.lit("malformed"))
        .when(F.coalesce(kind, F.lit("")) != "STRING", F.lit("no_table"))
        .when(~name.rlike(SAFE_TABLE_NAME), F.lit("unsafe_table"))
    )
    return recs.withColumn("reason", reason).withColumn(
        "table_name", F.when(F.col("reason").isNull(), name)
    )


def route_counts(classified: DataFrame) -> DataFrame:
    """Records per destination table, plus one row with a null destination counting rejects."""
    return classified.groupBy(F.col("table_name").alias("destination")).agg(F.count(F.lit(1)).alias("records"))


def _members(parents: DataFrame) -> DataFrame:
    """The non-null values directly inside the objects and lists in ``text``: their path, kind and text."""
    text = F.col("text")
    texts = F.from_json(text, T.MapType(T.StringType(), T.StringType()))
    fields = F.transform(
        F.map_entries(F.from_json(text, T.MapType(T.StringType(), T.VariantType()))),
        lambda e: F.struct(e["key"].alias("name"), F.schema_of_variant(e["value"]).alias("type"), texts[e["key"]].alias("text")),
    )
    element_texts = F.from_json(text, T.ArrayType(T.StringType()))
    elements = F.transform(
        F.from_json(text, T.ArrayType(T.VariantType())),
        lambda v, i: F.struct(F.lit(ELEMENT).alias("name"), F.schema_of_variant(v).alias("type"), element_texts[i].alias("text")),
    )
    others = [c for c in parents.columns if c not in ("path", "kind", "text")]
    return (
        parents.select(*others, "path", F.explode(F.when(F.col("kind") == "array", elements).otherwise(fields)).alias("_m"))
        .select(*others, F.concat("path", F.array("_m.name")).alias("path"),
                records.json_kind(F.col("_m.type"), F.col("_m.text")).alias("kind"), F.col("_m.text").alias("text"))
        .where("kind != 'null'")
    )


def field_kinds(recs: DataFrame) -> DataFrame:
    """One row per record and non-null top-level field: its ``path`` (a list of one name), ``kind`` and ``text``."""
    others = [c for c in recs.columns if c != "value"]
    return _members(recs.select(
        *others, F.array().cast("array<string>").alias("path"), F.lit("object").alias("kind"), F.col("value").alias("text")
    ))


def value_kinds(recs: DataFrame, work_dir: str) -> DataFrame:
    """One row per record and path that holds a value, at any depth, with its ``kind`` and whether it ``fits``.

    Elements of a list share one path.  Whole numbers among fractions count as fractions; a list
    of several other kinds is ``mixed`` and stored as text.  Whole numbers beyond 64 bits do not fit.
    Each level of nesting is written below ``work_dir`` before the next one is opened.
    """
    spark = recs.sparkSession
    others = [c for c in recs.columns if c != "value"]
    level, paths = field_kinds(recs), []
    while True:
        paths.append(f"{work_dir}/level_{len(paths)}")
        level.write.parquet(paths[-1])
        containers = spark.read.schema(level.schema).parquet(paths[-1]).where("kind in ('object', 'array')")
        if containers.isEmpty():
            break
        level = _members(containers)
    found = spark.read.schema(level.schema).parquet(*paths)
    fits = (F.col("kind") != "integer") | F.col("text").try_cast("bigint").isNotNull()
    kinds = F.array_sort("kinds")
    return (
        found.groupBy(*others, "path").agg(F.collect_set("kind").alias("kinds"), F.min(fits).alias("fits"))
        .select(*others, "path", "fits",
                F.when(F.size(kinds) == 1, kinds[0])
                .when(kinds == F.array(F.lit("fraction"), F.lit("integer")), F.lit("fraction"))
                .otherwise(F.lit("mixed")).alias("kind"))
    )


def first_kinds(kinds: DataFrame) -> DataFrame:
    """The kind of each table's values at their first occurrence, and when that was."""
    first = F.min(F.struct("batch", *ORDER, "kind")).alias("_f")
    return kinds.groupBy("table_name", "path").agg(first).select(
        "table_name", "path", "_f.kind", "_f.batch", *[f"_f.{c}" for c in ORDER]
    )


def resolve_conflicts(kinds: DataFrame, key: list[str], work_dir: str) -> DataFrame:
    """Keys of the records that give a known value another kind.

    ``kinds`` has a row per record and path, those of earlier batches (without a key) included.
    A value's kind is that of the first accepted record of the same table holding it.  Since a
    record's fate depends only on earlier records, iterating "first kinds among the
    accepted, then the records that agree with them" from all-accepted reaches the
    unique sequential answer; each round is written out to keep lineage short.
    """
    spark = kinds.sparkSession
    rejected = None
    for round_ in itertools.count():
        accepted = kinds if rejected is None else kinds.join(rejected, key, "left_anti")
        first = first_kinds(accepted).select("table_name", "path", F.col("kind").alias("first_kind"))
        conflicts = kinds.join(first, ["table_name", "path"]).where("kind != first_kind").select(*key).distinct()
        path = f"{work_dir}/rejected_{round_}"
        conflicts.write.parquet(path)
        found = spark.read.schema(conflicts.schema).parquet(path)
        if rejected is None:
            same = found.isEmpty()
        else:
            same = found.join(rejected, key, "left_anti").isEmpty() and rejected.join(found, key, "left_anti").isEmpty()
        rejected = found
        if same:
            return rejected


def table_schema(kinds: list[Row]) -> T.StructType:
    """A table's columns from the kinds of its values, in order of first appearance and name.

    Objects and lists that never held a value have no column yet.  Each column's metadata names
    the JSON key it comes from.
    """
    children: dict[tuple[str, ...], list[Row]] = {}
    for row in sorted(kinds, key=lambda r: (r.batch, r.ts, r.partition, r.offset, r.path)):
        children.setdefault(tuple(row.path[:-1]), []).append(row)

    def data_type(row: Row) -> T.DataType | None:
        path = tuple(row.path)
        if row.kind == "object":
            return struct(path)
        if row.kind == "array":
            elements = [data_type(r) for r in children.get(path, []) if r.path[-1] == ELEMENT]
            return T.ArrayType(elements[0]) if elements and elements[0] else None
        return T.DataType.fromDDL(COLUMN_TYPES.get(row.kind, "string"))

    def struct(path: tuple[str, ...]) -> T.StructType | None:
        fields, taken = [], set()
        for row in children.get(path, []):
            kind, key = data_type(row), row.path[-1]
            if kind is None:
                continue
            names = itertools.chain([key], (f"{key}_{n}" for n in itertools.count(2)))
            name = next(n for n in names if n.lower() not in taken)
            taken.add(name.lower())
            fields.append(T.StructField(name, kind, metadata={"json_key": key}))
        return T.StructType(fields) if fields else None

    return struct(()) or T.StructType([])


def json_schema(kind: T.DataType) -> T.DataType:
    """The same type with the names that the JSON records use."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(json_schema(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.metadata["json_key"], json_schema(f.dataType)) for f in kind.fields])
    return kind


def field_report(accepted: DataFrame, schema: T.StructType) -> DataFrame:
    """Per top-level field of ``schema``: its type, first time seen and records carrying it."""
    stats = field_kinds(accepted.select(*ORDER, "value")).groupBy(F.col("path")[0].alias("json_key")).agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("rows_with_field")
    )
    types = accepted.sparkSession.createDataFrame(
        [(f.metadata["json_key"], f.name, f.dataType.simpleString()) for f in schema.fields if f.name != ROUTE_FIELD],
        "json_key string, field_name string, field_type string",
    )
    return types.join(stats, "json_key").select("field_name", "field_type", "first_ts", "rows_with_field")


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    text = spark.read.text(path).first()[0]
    return T.StructType.fromJson(json.loads(text))


def typed_rows(accepted: DataFrame, schema: T.StructType) -> DataFrame:
    """Accepted records parsed with the table's merged schema."""
    return accepted.select(F.from_json("value", json_schema(schema)).cast(schema).alias("_r")).select("_r.*")


def compaction_target(total_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a table with their sizes, from a listing (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def fingerprint(df: DataFrame) -> Column:
    """An order-independent digest of a multiset of rows (count plus two hash sums)."""
    cols = [F.col(c) for c in df.columns]
    return F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def compact_table(spark: SparkSession, path: str, out_path: str, target_bytes: int = 128 << 20) -> dict:
    """Rewrite the table at ``path`` into about ``total / target_bytes`` files at ``out_path``.

    All files below ``path`` count, those of separate batches included, and columns that only
    some of them have are kept.  The old snapshot is left in place for its readers.  Raises when
    the rows written differ from the rows read.
    """
    sizes = file_sizes(spark, path).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes")).first()
    files_before, total = int(sizes["n"]), int(sizes["bytes"] or 0)
    source = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path)
    n_out = min(files_before, compaction_target(total, target_bytes)) if files_before else 1
    source.repartition(n_out).write.parquet(out_path)
    result = spark.read.schema(source.schema).parquet(out_path)
    before = source.agg(fingerprint(source).alias("f")).first()["f"]
    after = result.agg(fingerprint(result).alias("f")).first()["f"]
    if before != after:
        raise RuntimeError(f"compaction of {path} changed its rows: {before} != {after}")
    files_after = file_sizes(spark, out_path).count()
    return {"row_count": int(before["rows"]), "files_before": files_before, "files_after": int(files_after)}


def reshape_timer_records(recs: DataFrame, message: str = "Hello World") -> DataFrame:
    """The timer connector's transforms in order: wrap, insert time and message, drop the wrapper."""
    wrapped = recs.select(*recs.columns, F.struct(F.col("value").alias("originalValue")).alias("_r"))
    with_time = wrapped.withColumn("_r", F.col("_r").withField("timestamp", F.unix_millis("ts")))
    with_message = with_time.withColumn("_r", F.col("_r").withField("message", F.lit(message)))
    dropped = with_message.withColumn("_r", F.col("_r").dropFields("originalValue"))
    return dropped.select(*[c for c in recs.columns], "_r.timestamp", "_r.message")


def ingest_records(recs: DataFrame, lake_root: str, batch_id: int, nested_conflicts: bool = False) -> DataFrame:
    """Route one batch of sink records into the lake; returns the per-record status.

    A record is rejected when a top-level field has another kind than before, and with
    ``nested_conflicts`` also when a value inside one has.  Without it such records are accepted:
    their table reads null for the values that do not fit, and ``_unfit`` keeps the whole record.

    Writes, all below ``lake_root`` and keyed by ``batch_id`` so that a replayed
    batch overwrites its own output instead of adding to it:

    * ``tables/<name>/batch=<id>``: accepted records typed with the table's schema;
    * ``_schemas/<name>/batch=<id>``: the table's merged schema after the batch;
    * ``_kinds/batch=<id>``: the JSON kinds of all values known after the batch;
    * ``_rejects/batch=<id>``: rejected records with their reason;
    * ``_unfit/batch=<id>``: accepted records with values that their table cannot hold;
    * ``_status/batch=<id>``: one status row per record.
    """
    spark = recs.sparkSession
    key = ["topic", "partition", "offset"]
    root = lake_root.rstrip("/")
    work = f"{root}/_work/batch={batch_id}/{uuid.uuid4().hex}"
    classified = write_snapshot(classify(recs.select(*dict.fromkeys([*key, *ORDER]), "value")), f"{work}/classified")
    routed = classified.where(F.col("reason").isNull()).drop("reason")

    kinds = write_snapshot(value_kinds(routed, f"{work}/levels").withColumn("batch", F.lit(batch_id).cast("bigint")), f"{work}/kinds")
    prior = _prior_kinds(spark, root, batch_id)
    known = kinds.unionByName(prior, allowMissingColumns=True)
    decisive = known if nested_conflicts else known.where(F.size("path") == 1)
    conflicts = resolve_conflicts(decisive, key, f"{work}/conflicts").withColumn("accepted", F.lit(False))
    resolved = write_snapshot(
        routed.join(conflicts, key, "left").withColumn("accepted", F.col("accepted").isNull()),
        f"{work}/resolved", ["accepted", "table_name"],
    )
    accepted, refused = resolved.where("accepted"), resolved.where("not accepted")

    unrouted = classified.where(F.col("reason").isNotNull())
    rejects = unrouted.select(*key, "value", "reason").unionByName(
        refused.select(*key, "value", F.lit("type_conflict").alias("reason"))
    )
    rejects.write.mode("overwrite").parquet(f"{root}/_rejects/batch={batch_id}")

    taken = known.join(conflicts, key, "left_anti")
    first_kinds(taken).coalesce(1).write.mode("overwrite").parquet(f"{root}/_kinds/batch={batch_id}")
    merged = spark.read.schema(KINDS_SCHEMA).parquet(f"{root}/_kinds/batch={batch_id}")
    unfit = (
        kinds.join(merged.select("table_name", "path", F.col("kind").alias("first_kind")), ["table_name", "path"])
        .where("kind != first_kind or not fits").select(*key).distinct()
    )
    accepted.join(unfit, key, "left_semi").select(*key, "table_name", "value").write.mode("overwrite").parquet(
        f"{root}/_unfit/batch={batch_id}"
    )

    # One entry per destination table of this batch, and one row per column: short lists.
    for name in [r["table_name"] for r in accepted.select("table_name").distinct().collect()]:
        schema = table_schema(merged.where(F.col("table_name") == name).collect())
        write_schema(spark, schema, f"{root}/_schemas/{name}/batch={batch_id}")
        typed_rows(accepted.where(F.col("table_name") == name), schema).write.mode("overwrite").parquet(
            f"{root}/tables/{name}/batch={batch_id}"
        )
    status = unrouted.select(
        *key, F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("table_name"), "reason"
    ).unionByName(
        resolved.select(
            *key,
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            F.when(F.col("accepted"), F.col("table_name")).alias("table_name"),
            F.when(~F.col("accepted"), F.lit("type_conflict")).alias("reason"),
        )
    )
    status.write.mode("overwrite").parquet(f"{root}/_status/batch={batch_id}")
    return spark.read.schema(status.schema).parquet(f"{root}/_status/batch={batch_id}")


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Committed batch ids under ``path`` (folders named ``batch=<id>``), from a file listing."""
    from pyspark.errors import AnalysisException

    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    except AnalysisException:
        return []
    ids = files.select(F.regexp_extract("path", r"/batch=([0-9]+)/", 1).alias("b")).where(F.col("b") != "").distinct()
    # One row per committed batch of this folder.
    return sorted(int(r["b"]) for r in ids.collect())


def _prior_kinds(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The kinds known before batch ``batch_id``: each batch stores all of them, so only the last one is read."""
    earlier = [b for b in _batches(spark, f"{root}/_kinds") if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], KINDS_SCHEMA)
    return spark.read.schema(KINDS_SCHEMA).parquet(f"{root}/_kinds/batch={earlier[-1]}")


def latest_schema(spark: SparkSession, root: str, name: str, before_batch: int | None = None) -> T.StructType | None:
    """The stored merged schema of table ``name`` (as of batches before ``before_batch``)."""
    batches = _batches(spark, f"{root}/_schemas/{name}")
    if before_batch is not None:
        batches = [b for b in batches if b < before_batch]
    if not batches:
        return None
    return read_schema(spark, f"{root}/_schemas/{name}/batch={batches[-1]}")


def write_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Store a table's merged schema as one JSON document next to its data."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(path)


def read_table(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """A lake table read with its stored merged schema; older files read null for new fields."""
    root = lake_root.rstrip("/")
    schema = latest_schema(spark, root, name)
    if schema is None:
        raise ValueError(f"no lake table {name} under {root}")
    # Looked up recursively, since a folder's batch=<id> would replace a field of that name.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/tables/{name}")


def table_names(spark: SparkSession, lake_root: str) -> list[str]:
    """Names of the tables in the lake, from the listing of their stored schemas."""
    from pyspark.errors import AnalysisException

    root = lake_root.rstrip("/")
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/_schemas").select("path")
    except AnalysisException:
        return []
    names = files.select(F.regexp_extract("path", r"/_schemas/([^/]+)/batch=", 1).alias("t")).where(F.col("t") != "").distinct()
    # One row per lake table.
    return sorted(r["t"] for r in names.collect())


def query_tables(spark: SparkSession, lake_root: str, sql: str) -> DataFrame:
    """Ad hoc SQL over the lake: every table is registered as a view under its name."""
    for name in table_names(spark, lake_root):
        read_table(spark, lake_root, name).createOrReplaceTempView(name)
    return spark.sql(sql)
