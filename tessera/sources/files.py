"""Reading and writing text files: lines, delimited records and JSON lines.

Every reader returns a lazy DataFrame over a folder or glob, so one file per
task split is read in parallel; writers write one part file per task and
never pass rows through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tessera.functions.text import computed_once, last_group, parse_number
from tessera.session import materialize, new_work_path

# ---------------------------------------------------------------- lines


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row (``value``) per line of every file under ``path``.

    Line endings are removed; white space inside lines is kept. A path that
    does not exist raises an error.
    """
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)


def write_lines_if_absent(df: DataFrame, path: str, column: str = "value") -> bool:
    """Write ``column`` as text lines to ``path`` only if ``path`` is absent.

    An existing target is left untouched and no error is raised. Returns
    whether the target was absent before the call.
    """
    existed = path_exists(df.sparkSession, path)
    df.select(F.col(column).cast("string")).write.mode("ignore").text(path)
    return not existed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# ---------------------------------------------------------------- delimited


def _typed(raw: Column, field: StructField) -> Column:
    """Cast one text field to its declared type; bad values become NULL."""
    dt: DataType = field.dataType
    if isinstance(dt, StringType):
        return raw.alias(field.name)
    if isinstance(dt, (IntegralType, DecimalType)) or dt.typeName() in ("float", "double"):
        return parse_number(raw, dt.simpleString()).alias(field.name)
    return raw.try_cast(dt).alias(field.name)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = False,
    quote: str | None = None,
    multiline: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Positional typed load of delimited text.

    Field ``i`` of a line goes to column ``i`` of ``schema`` (with
    ``header=True`` the first line of each file is skipped and columns are
    matched by name instead). Fields are read as text first and then cast,
    so padded numbers parse and malformed values, like missing fields, become
    NULL; extra fields are dropped and blank lines give no row. With
    ``quote=None`` quote characters are plain text; pass ``quote='"'`` to read
    files written by :func:`write_delimited`, and ``multiline=True`` when
    quoted values may hold line breaks. ``null_value`` names a field text
    that also means NULL, such as Hive's ``\\N``.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("quote", quote if quote is not None else "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if quote is not None:
        # An unquoted empty field is NULL either way; with a NUL marker as the
        # null text, a quoted empty field ("") stays an empty string instead
        # of turning into NULL too.
        reader = reader.option("escape", quote).option("nullValue", "\u0000")
    if multiline:
        reader = reader.option("multiLine", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if header:
        # Without a schema every column is text, named by the header line. A
        # file whose header has another order is refused, not misread.
        raw = reader.option("enforceSchema", "false").csv(path)
    else:
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        raw = reader.schema(text_schema).csv(path)
    return raw.select(*[_typed(F.col(f.name), f) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Store a flat DataFrame as delimited part files; fails if ``path`` exists.

    Values holding the separator, a quote or a line break are quoted (quotes
    doubled), surrounding spaces are kept, NULL is an empty field and the
    empty string is ``""``.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_nested(df: DataFrame, path: str, sep: str = "|") -> None:
    """Store a DataFrame whose list or struct columns are written as JSON text."""
    cols = [
        F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
        if isinstance(f.dataType, (ArrayType, StructType)) or f.dataType.typeName() == "map"
        else F.col(f.name)
        for f in df.schema.fields
    ]
    write_delimited(df.select(*cols), path, sep=sep)


def read_nested(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Read back what :func:`write_nested` stored, parsing the JSON columns."""
    flat = StructType(
        [
            StructField(f.name, StringType(), True)
            if isinstance(f.dataType, (ArrayType, StructType)) or f.dataType.typeName() == "map"
            else f
            for f in schema.fields
        ]
    )
    raw = read_delimited(spark, path, flat, sep=sep, quote='"', multiline=True)
    return raw.select(
        *[
            F.from_json(F.col(f.name), f.dataType).alias(f.name)
            if flat[f.name].dataType != f.dataType
            else F.col(f.name)
            for f in schema.fields
        ]
    )


# ---------------------------------------------------------------- JSON lines


def _json_type_ok(key: str, allowed: tuple[str, ...]) -> Column:
    """Whether ``key`` of the parsed object is absent, JSON null or of an
    allowed variant type."""
    kind = F.expr("schema_of_variant(variant_get(__v, '$." + key + "'))")
    return kind.isNull() | kind.isin("VOID", *allowed)


def read_json_lines(
    lines: DataFrame,
    fields: dict[str, tuple[str, str]] | None = None,
    column: str = "value",
) -> tuple[DataFrame, DataFrame]:
    """Typed load of one JSON object per line, strict about types.

    ``fields`` maps an output column to ``(json_key, type)`` where type is
    ``'bigint'`` or ``'string'``; by default the film schema
    ``film_id <- _id bigint, title string, genres string``. A line is accepted
    when it is exactly one JSON object whose listed keys are each absent,
    null or of the declared type (integers must fit in 64 bits; numbers are
    not strings). Returns ``(accepted, rejected)``: accepted rows with strings
    fully decoded, and the rejected lines' text in ``value``.
    """
    if fields is None:
        fields = {"film_id": ("_id", "bigint"), "title": ("title", "string"), "genres": ("genres", "string")}
    kinds = {"bigint": ("BIGINT",), "string": ("STRING",)}
    body = F.regexp_replace(F.col(column), r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    parsed = lines.select(F.col(column).alias("value"), body.alias("__body")).withColumn(
        "__v", F.expr("try_variant_get(try_parse_json('[' || __body || ']'), '$[0]', 'variant')")
    )
    ok = (
        F.col("__v").isNotNull()
        & F.expr("schema_of_variant(__v)").startswith("OBJECT")
        & F.col("__body").startswith("{")
        & F.col("__body").endswith("}")
        # The parser stops after the first value. What follows it breaks this
        # wrapping or the one that the value was read from.
        & F.expr("try_parse_json('{\"v\":' || __body || '}')").isNotNull()
    )
    for _, (key, type_name) in fields.items():
        ok = ok & _json_type_ok(key, kinds[type_name])
    # Values are read with try_variant_get: they are computed for every line,
    # and only the accepted lines, whose types were checked, keep them.
    values = {
        name: F.expr(f"try_variant_get(__v, '$.{key}', '{type_name}')") for name, (key, type_name) in fields.items()
    }
    marked = computed_once(parsed, {"__ok": F.coalesce(ok, F.lit(False)), **values}, keep=["value"])
    accepted = marked.where("__ok").select(*fields)
    rejected = marked.where(~F.col("__ok")).select("value")
    return accepted, rejected


# Field patterns of the film loader: the text after the quoted key, optional
# white space, a colon and optional white space. Ids are unsigned ASCII
# digits; titles and genres are the characters up to the next double quote.
FILM_ID_PATTERN = r'"_id"\s*:\s*([0-9]+)'
FILM_TITLE_PATTERN = r'"title"\s*:\s*"([^"]+)"'
FILM_GENRES_PATTERN = r'"genres"\s*:\s*"([^"]+)"'


def extract_records(
    lines: DataFrame,
    patterns: dict[str, tuple[str, str]] | None = None,
    required: str = "film_id",
    column: str = "value",
) -> DataFrame:
    """Turn raw lines into typed columns with one regex per field.

    ``patterns`` maps an output column to ``(regex, type)``; the value is
    capture group 1 of the last place the regex matches in the line, NULL
    when it matches nowhere or the text does not fit the type. Lines whose
    ``required`` column is NULL are dropped. By default the film fields
    ``film_id``, ``title`` and ``genres`` are extracted; escapes are not
    decoded, so a title stops before an escaped quote.
    """
    if patterns is None:
        patterns = {
            "film_id": (FILM_ID_PATTERN, "bigint"),
            "title": (FILM_TITLE_PATTERN, "string"),
            "genres": (FILM_GENRES_PATTERN, "string"),
        }
    cols = {}
    for name, (pattern, type_name) in patterns.items():
        value = last_group(column, pattern)
        cols[name] = value if type_name == "string" else value.try_cast(type_name)
    return computed_once(lines, cols).where(F.col(required).isNotNull())


# ---------------------------------------------------------------- inventory


def file_inventory(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Path, size and modification time of every non-empty file under ``path``.

    Files at any depth are listed; names starting with '_' or '.' are skipped
    as Spark skips them on every read. File contents are never read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (
        reader.load(path)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
        .where(F.col("length") > 0)
    )


def _checksums(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """The path within ``folder`` and a checksum of every file. Spark does not list empty files."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    whole = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Listed paths start with the folder's full address and a slash.
    within = F.expr(f"substring(path, {len(whole) + 2})")
    return files.select(within.alias(f"{side}_path"), F.sha2("content", 256).alias(f"{side}_sum"))


def folder_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """What changed between two states of a folder: ``change, old_path, new_path``, one row per difference.

    A file with other content is ``changed``. A path only in ``old`` and one only in ``new`` with equal content make a ``moved``
    file; among several such paths the first ones in path order belong together. The others are ``removed`` or
    ``added``. Every file's content is read once, whole, by one task, which is limited to 2 GB a file. Empty files count as absent.
    """
    before, after = _checksums(spark, old, "old"), _checksums(spark, new, "new")
    both = materialize(before.join(after, F.col("old_path") == F.col("new_path"), "full"), new_work_path(spark, "folder-states"))
    changed = both.where("old_sum <> new_sum").select(F.lit("changed").alias("change"), "old_path", "new_path")

    def only(name: str, other: str) -> DataFrame:
        """Each path on one side only, with its turn among those of equal content."""
        turn = F.row_number().over(Window.partitionBy(f"{name}_sum").orderBy(f"{name}_path"))
        return both.where(F.col(f"{other}_path").isNull()).select(f"{name}_path", F.col(f"{name}_sum").alias("sum"), turn.alias("turn"))

    change = F.when(F.col("new_path").isNull(), "removed").when(F.col("old_path").isNull(), "added").otherwise("moved")
    paired = only("old", "new").join(only("new", "old"), ["sum", "turn"], "full").select(change.alias("change"), "old_path", "new_path")
    return changed.unionByName(paired)
