"""Allow and block rules for web addresses, applied by a sort-merge sweep.

A host is turned into a key of its labels in reverse order (``www.example.com``
becomes ``com.example.www.``), so a host and all its subdomains form one
interval of the sorted keys. Pages and rules are dealt out over key ranges, a
rule to every range that its interval touches, and each range is swept once in
key order: rules that enclose the current key stay on a stack, nested ones on
top, and a page is judged by the stacked rules whose path begins its own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cablecube.llm.common import ascii_lower, read_table

#: Verdict and address prefix of the corpus's standing rules.
CORPUS_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Keys sampled for each range; only the evenness of the ranges depends on it.
SAMPLE_PER_RANGE = 64
_RESULT = "page_id long, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rules_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, "host/path") as the table that ``judge_pages`` takes."""
    rows = [(rule.partition("/")[0], "/" + rule.partition("/")[2], verdict) for verdict, rule in rules]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge the pages of one sorted key range; rules come before the pages they enclose."""
    stack: list[tuple[str, int, dict]] = []
    for batch in batches:
        out: list[tuple] = []
        for key, is_page, page_id, host, path, verdict in zip(*(batch.column(i).to_pylist() for i in range(6))):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_page:
                if not stack or stack[-1][0] != key:
                    stack.append((key, len(host), {}))
                stack[-1][2].setdefault(len(path), {})[path] = (host + path, verdict)
                continue
            best = (-1, -1, None, default)
            for _, host_length, by_length in stack:
                for length, rules in by_length.items():
                    if (found := rules.get(path[:length])) and length <= len(path):
                        best = max(best, (host_length + length, host_length, *found), key=lambda x: x[:2])
            out.append((page_id, host, path, best[2], best[3]))
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
            names=["page_id", "host", "path", "rule", "verdict"],
        )


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page with the longest rule that fits its url, and the verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the page's path starts with the rule's path; the longest
    host and path together wins, then the longer host. Without a fitting rule
    ``rule`` is null and the verdict is ``default``. A url that is null or has no
    ``://`` has an empty host and path and fits no rule. Repeated pages are each
    judged; of equal rules that disagree, the greater verdict counts. Rules with
    a null are ignored, and so are other columns.
    """
    spark = pages.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    host, path = host_and_path(F.col("url"))
    keyed = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("key", host_key(F.col("host")))
        .withColumn("tie", F.xxhash64("page_id", "path"))
    )
    sample = sorted((r.key, r.tie) for r in keyed.select("key", "tie").orderBy("tie", "key").limit(ranges * SAMPLE_PER_RANGE).collect())
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf(IntegerType())
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, x) for x in zip(key, tie)], dtype="int32")

    @F.pandas_udf(ArrayType(IntegerType()))
    def ranges_touched(key: pd.Series) -> pd.Series:
        # From the range of the interval's first key to that of its last.
        return pd.Series([list(range(bisect_left(bounds, (k,)), bisect_right(bounds, (k + "\U0010ffff",)) + 1)) for k in key])

    columns = ["part", "key", "is_page", "tie", "page_id", "host", "path", "verdict"]
    judged = keyed.withColumn("part", range_of("key", "tie")).withColumn("is_page", F.lit(True)).withColumn("verdict", F.lit(None).cast("string"))
    dealt = (
        rules.select("host", "path", "verdict")
        .dropna()
        .withColumn("key", host_key(F.col("host")))
        .withColumn("part", F.explode(ranges_touched("key")))
        .withColumns({"is_page": F.lit(False), "tie": F.lit(0).cast("long"), "page_id": F.lit(None).cast("long")})
    )
    swept = (
        judged.select(columns)
        .unionByName(dealt.select(columns))
        .repartitionById(ranges, F.col("part"))
        .sortWithinPartitions("key", "is_page", "path", "verdict")
        .select("key", "is_page", "page_id", "host", "path", "verdict")
    )
    return swept.mapInArrow(lambda batches: _sweep(batches, default), _RESULT)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts of the corpus rules on all pages of a source folder."""
    return judge_pages(read_table(spark, source_dir, "pages"), rules_table(spark, CORPUS_RULES))


#: The same result stated as SQL.
PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
         ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), cut AS (
  SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
  SELECT page_id, regexp_extract(rest, '^[^/?#]*') AS raw, rest FROM cut
), p AS (
  SELECT page_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(substr(rest, length(raw) + 1), '^[^?#]*') AS path FROM parts
)
SELECT p.page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM p LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
