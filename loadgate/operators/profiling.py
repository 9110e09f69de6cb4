"""Pre-migration profiling of source exports.

Profiles over many columns unpivot the columns into (table, column, value) rows
and aggregate once, with map-side combining, instead of one job per column.
Distinct counts therefore shuffle each distinct (column, value) pair once, and a
hot value (a NULL-heavy column, a common code) is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.contract import DATE, TEXT, TableContract
from loadgate.functions.dates import legacy_date
from loadgate.functions.text import is_blank
from loadgate.operators.conform import conform_missing_columns, fill_defaults

Tables = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return c if isinstance(field.dataType, T.StringType) else c.cast("string")


def unpivot_columns(table: str, df: DataFrame, fields: Sequence[T.StructField] | None = None, first: int = 0) -> DataFrame:
    """(table_name, column_no, column_name, value) rows: one per source row and column, with columns numbered from ``first``."""
    fields = list(fields if fields is not None else df.schema.fields)
    cells = F.array(*[
        F.struct(
            F.lit(first + i).alias("column_no"),
            F.lit(f.name).alias("column_name"),
            _value_text(f).alias("value"),
        )
        for i, f in enumerate(fields)
    ])
    return df.select(F.lit(table).alias("table_name"), F.inline(cells))


def _every_column(cells: DataFrame, columns: Sequence[tuple]) -> DataFrame:
    """``cells`` plus one row per column with ``n_cells`` 0 and no value, so that columns without rows are reported.

    ``columns`` holds the leading values of ``cells`` per column; cells of the data have ``n_cells`` 1.
    """
    names = cells.columns
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields[:len(columns[0])])
    extra = cells.sparkSession.createDataFrame(list(columns), kinds)
    extra = extra.withColumn("value", F.lit(None).cast("string")).select(*names, F.lit(0).alias("n_cells"))
    return cells.withColumn("n_cells", F.lit(1)).unionByName(extra)


def column_profile(tables: Tables) -> DataFrame:
    """Per source column: rows, NULLs, blanks, exact distinct non-NULL values, longest text.

    Tasks hold and send each distinct value with the number of its column; names join the finished counts.
    """
    parts, columns = [], []
    for name, df in tables.items():
        parts.append(unpivot_columns(name, df, first=len(columns)).select("column_no", "value"))
        columns += [(len(columns) + i, name, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(df.schema.fields)]
    cells = _every_column(_union(parts), [(number,) for number, *_ in columns])
    per_value = cells.groupBy("column_no", "value").agg(F.sum("n_cells").alias("n"))
    counts = per_value.groupBy("column_no").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(0)).cast("bigint").alias("n_blank"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    names = cells.sparkSession.createDataFrame(columns, "column_no int, table_name string, column_name string, is_text boolean")
    return counts.join(F.broadcast(names), "column_no").select(
        "table_name", "column_name", "n_rows", "n_null",
        F.when(F.col("is_text"), F.col("n_blank")).otherwise(0).alias("n_blank"),
        "n_distinct",
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def key_candidates(tables: Tables) -> DataFrame:
    """Columns with no NULL and no value on two rows (text compared exactly)."""
    prof = column_profile(tables)
    return prof.filter((F.col("n_rows") > 0) & (F.col("n_null") == 0) & (F.col("n_distinct") == F.col("n_rows"))).select(
        "table_name", "column_name"
    )


def exact_repeated_rows(tables: Tables) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and the extra copies."""
    parts = []
    for name, df in tables.items():
        distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("n")
        )
        parts.append(distinct_rows.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        ))
    return _union(parts).withColumn("n_extra_copies", F.col("n_rows") - F.col("n_distinct_rows"))


def approx_distinct_keys(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """Per table: exact row count and a HyperLogLog++ estimate of distinct first-column values."""
    return _union([
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.approx_count_distinct(F.col(f"`{df.columns[0]}`"), rsd).cast("bigint").alias("approx_distinct"),
        )
        for name, df in tables.items()
    ])


def approx_text_length_quantiles(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Per text column: non-NULL values and approximate 50th, 95th and 99th length percentiles."""
    text = {name: [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)] for name, df in tables.items()}
    cells = _every_column(
        _union([unpivot_columns(name, tables[name], fields).drop("column_no") for name, fields in text.items() if fields]),
        [(name, f.name) for name, fields in text.items() for f in fields],
    ).withColumn("len", F.length("value"))
    q = F.percentile_approx("len", [0.5, 0.95, 0.99], accuracy)
    return cells.groupBy("table_name", "column_name").agg(
        F.count("value").cast("bigint").alias("n_values"), q.alias("q")
    ).select(
        "table_name", "column_name", "n_values",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def fk_candidates(tables: Tables, min_rows: int = 100, min_coverage: float = 0.95) -> DataFrame:
    """Likely foreign keys: bigint columns whose non-NULL values almost all occur in another
    table's bigint column.

    Child values are counted per (column, value) and parent values made distinct
    per (column, value) before the join on value, so each value meets at most one
    row per column on either side: the join fans out by the number of key
    columns in the schema, never by the data.
    """
    parts = []
    for name, df in tables.items():
        ints = [f for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
        if not ints:
            continue
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("value"))
                          for f in ints])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(cells)))
    values = _union(parts).filter(F.col("value").isNotNull())
    child = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = child.groupBy("table_name", "column_name").agg(F.sum("n").alias("n_child"))
    parent = values.select(
        F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"), "value"
    ).distinct()
    hits = (
        child.join(parent, "value")
        .filter(F.col("table_name") != F.col("parent_table"))
        .groupBy("table_name", "column_name", "parent_table", "parent_column")
        .agg(F.sum("n").alias("n_hit"))
    )
    return (
        hits.join(totals, ["table_name", "column_name"])
        .filter(F.col("n_child") >= min_rows)
        .withColumn("coverage", (F.col("n_hit") / F.col("n_child")).cast("double"))
        .filter(F.col("coverage") >= min_coverage)
        .select(
            F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"),
            "parent_table", "parent_column", "coverage",
        )
    )


def _matched(df: DataFrame, contract: TableContract) -> dict[str, str]:
    """Target column name -> source column name, matched ignoring case."""
    names = {c.upper(): c for c in df.columns}
    return {c.name: names[c.name.upper()] for c in contract.columns if c.name.upper() in names}


def date_quality(sources: Mapping[str, tuple[DataFrame, TableContract]]) -> DataFrame:
    """Per DATE target column: values missing, readable and unreadable as day/month/year text."""
    parts = []
    for table, (df, contract) in sources.items():
        matched = _matched(df, contract)
        cols = [c for c in contract.columns if c.kind == DATE and c.name in matched]
        if not cols:
            continue
        cells = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                                   F.col(matched[c.name]).cast("string").alias("value")) for c in cols])
        long = _every_column(df.select(F.lit(table).alias("table_name"), F.inline(cells)),
                             [(table, c.name) for c in cols])
        missing = F.col("value").isNull() | is_blank(F.col("value"))
        parsed = ~missing & legacy_date(F.col("value")).isNotNull()
        parts.append(long.groupBy("table_name", "column_name").agg(
            F.count_if(missing & (F.col("n_cells") > 0)).cast("bigint").alias("n_missing"),
            F.count_if(parsed).cast("bigint").alias("n_parsed"),
            F.count_if(~missing & ~parsed).cast("bigint").alias("n_unparsed"),
        ))
    return _union(parts)


def width_report(sources: Mapping[str, tuple[DataFrame, TableContract]]) -> DataFrame:
    """Per target text column with a source column: declared width, longest value after
    defaults (blank text without a default counts with its own length), and rows longer than the width."""
    parts = []
    for table, (df, contract) in sources.items():
        matched = _matched(df, contract)
        cols = [c for c in contract.columns if c.kind == TEXT and c.name in matched and c.length is not None]
        if not cols:
            continue
        filled = fill_defaults(conform_missing_columns(df, contract), contract)
        cells = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                                   F.lit(c.length).cast("bigint").alias("data_length"),
                                   F.col(c.name).cast("string").alias("value")) for c in cols])
        long = _every_column(filled.select(F.lit(table).alias("table_name"), F.inline(cells)),
                             [(table, c.name, c.length) for c in cols])
        parts.append(long.groupBy("table_name", "column_name", "data_length").agg(
            F.max(F.length("value")).cast("int").alias("max_length"),
            F.count_if(F.length("value") > F.col("data_length")).cast("bigint").alias("n_over"),
        ))
    return _union(parts)


def header_dictionary_diff(spark, sources: Mapping[str, tuple[Sequence[str], TableContract]]) -> DataFrame:
    """Target columns the source lacks and source columns the target lacks, names ignoring case.

    Works on column names only (schemas), never on rows.
    """
    rows = []
    for table, (columns, contract) in sources.items():
        src = {c.upper(): c for c in columns}
        tgt = {c.name.upper(): c.name for c in contract.columns}
        rows += [(table, tgt[u], "missing_in_source") for u in tgt if u not in src]
        rows += [(table, src[u], "extra_in_source") for u in src if u not in tgt]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def duplicate_key_profile(sources: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table with a key: repeated keys, their rows, and how many repeat as identical copies.

    Rows are first counted per (key, whole row), so identical copies collapse
    map-side; a key is identical when it has one distinct row and conflicting
    when it has more.
    """
    parts = []
    for table, (df, key) in sources.items():
        key = list(key)
        non_null = df
        for k in key:
            non_null = non_null.filter(F.col(k).isNotNull())
        variants = non_null.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("n")
        )
        per_key = variants.groupBy(*key).agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
        ).filter(F.col("n_rows") > 1)
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("n_repeated_keys"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows_repeated"),
            F.count_if(F.col("n_variants") == 1).cast("bigint").alias("n_identical_keys"),
            F.count_if(F.col("n_variants") > 1).cast("bigint").alias("n_conflicting_keys"),
        ))
    return _union(parts)


def document_digits(c: Column) -> Column:
    """A tax document reduced to its digits; NULL when none is left."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def shared_tax_documents(people: DataFrame, document: str = "nr_cpf_cnpj", person: str = "cd_pessoa") -> DataFrame:
    """Documents held by two or more distinct person codes, punctuation ignored."""
    docs = people.select(document_digits(F.col(document)).alias("document"), F.col(person).alias("p"))
    pairs = docs.filter(F.col("document").isNotNull() & F.col("p").isNotNull()).distinct()
    return (
        pairs.groupBy("document").agg(F.count(F.lit(1)).cast("bigint").alias("n_people"))
        .filter(F.col("n_people") >= 2)
    )
