"""Finding personal data: fixed patterns, and candidates judged by boosted trees.

E-mail and IP addresses, card and phone numbers with a strict form are always
spans. Two generators of higher recall propose looser candidates, which may
overlap: numbers grouped like a phone number and addresses with a spelt-out or
spaced at sign. Gradient-boosted trees score them by format and context. They
learn from strict matches rewritten into loose forms, from generated addresses
and numbers, and from words and numbers that are no contact data; neither "+" nor
the at sign is among the features. A candidate becomes a span above a score at
which held-out examples are right often enough.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled

#: Strict patterns, leftmost and without overlaps. The starts (after the last
#: match, or not inside a run) and possessive counts keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
_LOCAL, _LABEL = r"[\p{L}\p{N}._%+-]{1,64}+", r"[\p{L}\p{N}-]{1,63}+"
_DOT = r"\x20?(?:\[dot\]|\(dot\))\x20?"
#: Looser generators, by the kind they propose. Bounded counts keep long runs linear.
GENERATORS = {
    "email": rf"(?i)(?<![\p{{L}}\p{{N}}._%+-]){_LOCAL}(?:{_DOT}{_LOCAL}){{0,4}}+\x20?(?:@|\[at\]|\(at\))\x20?{_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{0,8}}+",
    "phone": r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){8,14}+(?![0-9])",
}
#: Spellings of the at sign in loose addresses.
AT_SIGNS = [" @ ", "[at]", " [at] ", "(at)", " (at) "]
#: Forms of contact data and of other text that the generators propose too.
#: "#" stands for a digit, "*" for a letter and "@" for any at sign.
CONTACT_FORMS = {
    "email": [f"{name}@{host}" for name in ("****", "***.*****", "*****##", "*_*******", "**") for host in ("*****.***", "***.**", "***-*****.**", "****.******.***", "*****[dot]***", "**** (dot) **")],
    "phone": ["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "1-###-###-####", "1 (###) ###-####", "0# ## ## ## ##", "0## #######", "0### ######", "0#### ######", "(0##) ########", "00## ### #######", "00## ## ########"],
}
OTHER_FORMS = {
    "email": [f"{word}@{other}" for word in ("**", "****", "*******", "##") for other in ("**", "***", "*****", "********", "##", "#.##", "##.#")],
    "phone": ["20##-0#-1# 20##", "20##-0#-1# 20##-0#-2#", "1#.0#.20## 1#", "1#.0#.20## - 2#.0#.20##", "19## 19## 20##", "19## 20## 20## 20##", "20##-20## 20##", "978-#-##-######-#", "978##########", "#########", "##########", "############", "##.## ##.## ##.##", "#.## #.## #.## #.##", "# # # # # # # # # #", "## ## ## ## ##", "#.###.###.###", "### ### ###", "####-####-####", "#### #### ####", "#####-####", "###-##-####", "##.###.##.###", "1##.1##.##.##"],
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
#: Strict matches that the trees are fitted on at most, the precision asked of added spans, and examples of every form.
TRAINING_ROWS, PRECISION, PER_FORM = 20_000, 0.98, 80
FEATURES = ["length", "digits", "signs", "spaces", "letters", "groups", "dots", "first_group", "last_group", "zero", "domain", "after_word", "before_word", "introduced"]


def _matches(kind: str, strict: bool, pattern: str) -> Column:
    """Every match of a pattern with the length of the gap before it and the text around.

    Gaps and matches alternate, so positions follow from their lengths. The last
    element is the gap after the last match.
    """
    gaps, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pieces = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("match"), F.length(g).alias("gap"), F.right(g, F.lit(24)).alias("before"), F.left(g, F.lit(2)).alias("head")))
    return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.when(F.col("text").rlike(pattern), pieces).alias("pieces"))


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_valid() -> Column:
    """The checks behind the strict patterns."""
    digits = F.length(_digits("match"))
    return (
        F.when(F.col("kind") == "ip", F.col("match").rlike(_IP))
        .when(F.col("kind") == "card", digits.between(14, 19) & F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))"))
        .when(F.col("kind") == "phone", digits.between(10, 15))
        .otherwise(True)
    )


def _located(documents: DataFrame) -> DataFrame:
    """row_no, kind, strict, start, end, match and context of all strict matches and candidates."""
    found = documents.withColumn("found", F.explode("found")).select("row_no", "found.kind", "found.strict", F.posexplode("found.pieces"))
    # One group is one pattern's matches in one text.
    row = Window.partitionBy("row_no", "kind", "strict").orderBy("pos")
    size = F.col("col.gap") + F.coalesce(F.length("col.match"), F.lit(0))
    placed = found.select("*", F.sum(size).over(row).cast("long").alias("end"), F.lead("col.head").over(row).alias("after"))
    start = F.col("end") - F.length("col.match")
    return placed.where("col.match is not null").select("row_no", "kind", "strict", start.alias("start"), "end", "col.match", "col.before", "after")


def _with_features(candidates: DataFrame) -> DataFrame:
    count = lambda pattern: F.regexp_count("match", F.lit(pattern)).cast("double")
    cue = F.when(F.col("kind") == "phone", F.lower("before").rlike(r"tel|phone|call|mobile|fax")).otherwise(F.lower("before").rlike("mail|contact|write"))
    return candidates.withColumns(
        {
            "length": F.length("match").cast("double"),
            "digits": count("[0-9]"),
            "signs": count(r"[().-]"),
            "spaces": count(r"\x20"),
            "letters": count("[A-Za-z]"),
            "groups": count("[0-9]+"),
            "dots": count(r"\."),
            "first_group": F.length(F.regexp_extract("match", "[0-9]+", 0)).cast("double"),
            "last_group": F.length(F.regexp_extract("match", "[0-9]+$", 0)).cast("double"),
            "zero": F.col("match").rlike(r"^\(?0").cast("double"),
            "domain": F.col("match").rlike(rf"(?i)(?:\.|{_DOT})\p{{L}}{{2,}}$").cast("double"),
            "after_word": F.coalesce(F.col("after").rlike(r"^\w"), F.lit(False)).cast("double"),
            "before_word": F.col("before").rlike(r"\w$").cast("double"),
            "introduced": cue.cast("double"),
        }
    )


def _pick(values: list[str], *seed: str) -> Column:
    """One of the values, drawn by a hash of the seed columns."""
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64(*seed), F.lit(len(values))) + 1).cast("int"))


def _rewritten(strict: DataFrame) -> DataFrame:
    """Examples from strict matches: contact data in loose forms, other numbers, and words around an at sign."""
    sign, national = _pick(AT_SIGNS, "match", "start"), F.pmod(F.xxhash64("start", "match"), F.lit(2)) == 0
    number = F.when(national, F.regexp_replace("match", r"^\+[0-9]{1,3}[\x20.-]+", "")).otherwise(F.col("match"))
    loose = F.when(F.col("kind") == "email", F.replace("match", F.lit("@"), sign)).when(F.col("kind") == "phone", F.ltrim(number, F.lit("+"))).otherwise(F.col("match"))
    contact = F.col("kind").isin("email", "phone")
    two_words = r"(\p{L}+)\P{L}+(\p{L}+)\P{L}*$"
    words = F.concat(F.regexp_extract("before", two_words, 1), sign, F.regexp_extract("before", two_words, 2))
    example = lambda kind, match, before, label: F.struct(kind.alias("kind"), match.alias("match"), before.alias("before"), F.col("after"), label.cast("double").alias("label"))
    both = F.array(
        example(F.when(F.col("kind") == "email", "email").otherwise("phone"), loose, F.col("before"), contact),
        example(F.lit("email"), words, F.regexp_replace("before", two_words, ""), F.lit(0)),
    )
    return strict.select(F.explode(both).alias("x")).select("x.*", F.lit(False).alias("generated"))


def _generated(spark: SparkSession) -> DataFrame:
    """Examples of all forms, with random digits and letters, some of them introduced by a word."""
    forms = [F.struct(F.lit(k).alias("kind"), F.lit(f).alias("form"), F.lit(label).alias("label")) for label, by_kind in ((1.0, CONTACT_FORMS), (0.0, OTHER_FORMS)) for k, fs in by_kind.items() for f in fs]
    rows = spark.range(PER_FORM).select("id", F.explode(F.array(*forms)).alias("x")).select("id", "x.*")
    drawn = lambda i, n: F.pmod(F.xxhash64("id", "form", i), F.lit(n)).cast("int")
    filled = F.transform(F.split("form", ""), lambda c, i: F.when(c == "#", drawn(i, 10).cast("string")).when(c == "*", F.char(drawn(i, 26) + 97)).otherwise(c))
    cues = F.when(F.col("label") == 0, _pick(["", "and ", "no. ", "from "], "form", "id")).when(F.col("kind") == "phone", _pick(["", "and ", "call ", "tel. "], "form", "id"))
    before = F.coalesce(cues, _pick(["", "and ", "mail ", "write to "], "form", "id"))
    match = F.replace(F.array_join(filled, ""), F.lit("@"), _pick(AT_SIGNS, "id", "form"))
    return rows.select("kind", match.alias("match"), before.alias("before"), F.lit(" ").alias("after"), "label", F.lit(True).alias("generated"))


def _accepted(candidates: DataFrame, strict: DataFrame, training_rows: int, precision: float) -> DataFrame:
    """Candidates that the trees accept."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    proposed = F.lit(False)
    for kind, pattern in GENERATORS.items():
        proposed |= (F.col("kind") == kind) & F.col("match").rlike(f"^(?:{pattern})$")
    examples = _rewritten(strict).unionByName(_generated(strict.sparkSession)).where(proposed)
    # Equal texts are on the same side, so no held-out example was learned.
    drawn = _with_features(examples).withColumn("draw", F.xxhash64("match")).withColumn("held_out", F.pmod("draw", F.lit(4)) == 0)
    known = settled(assembler.transform(drawn).select("kind", "features", "label", "generated", "draw", "held_out"))
    learned = known.where("not held_out")
    sample = settled(learned.where("not generated").orderBy("draw").limit(training_rows).unionByName(learned.where("generated")))
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=7).fit(sample)
    score = F.floor(vector_to_array("probability")[1] * 100)
    # Calibration: the lowest score from which on the held-out examples are right often enough, rewritten and generated ones alike.
    above = Window.partitionBy("kind", "generated").orderBy(F.desc("score"))
    curve = model.transform(known.where("held_out")).groupBy("kind", "generated", score.alias("score")).agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
    exact = curve.withColumn("precision", F.sum("right").over(above) / F.sum("n").over(above))
    lowest = exact.groupBy("kind", "generated").agg(F.coalesce(F.min(F.when(F.col("precision") >= precision, F.col("score"))), F.lit(101)).alias("score"))
    thresholds = {r["kind"]: r["score"] for r in lowest.groupBy("kind").agg(F.max("score").alias("score")).collect()}
    needed = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    return model.transform(assembler.transform(_with_features(candidates))).where(score >= needed[F.col("kind")])


def find_private_data(documents: DataFrame, training_rows: int = TRAINING_ROWS, precision: float = PRECISION) -> DataFrame:
    """One row per document with its spans of personal data.

    Returns doc_id, the count of strict spans by kind, base_sha256 (of the strict
    spans) and spans (all). Spans are written kind:start:end in code points, end
    exclusive, by start and kind, joined by commas. A null text counts as empty.
    Rows that repeat a doc_id have a row each. A candidate that
    overlaps a strict span adds nothing. Other columns are ignored.
    """
    text = documents.select("doc_id", F.monotonically_increasing_id().alias("row_no"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    matches = [_matches(k, True, p) for k, p in PATTERNS.items()] + [_matches(k, False, p) for k, p in GENERATORS.items()]
    rows = settled(text.select("doc_id", "row_no", F.filter(F.array(*matches), lambda m: m["pieces"].isNotNull()).alias("found")))
    located = settled(_located(rows).where(~F.col("strict") | _is_valid()))
    strict = located.where("strict")
    base = strict.select("row_no", "kind", "start", "end")
    other = base.select(F.col("row_no").alias("base_row"), F.col("start").alias("base_start"), F.col("end").alias("base_end"))
    overlaps = (F.col("row_no") == F.col("base_row")) & (F.col("base_start") < F.col("end")) & (F.col("start") < F.col("base_end"))
    candidates = located.where("not strict").join(other, overlaps, "left_anti")
    added = _accepted(candidates, strict, training_rows, precision).select("row_no", "kind", "start", "end", F.lit(False).alias("base"))
    spans = base.withColumn("base", F.lit(True)).unionByName(added)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = spans.groupBy("row_no").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind", "base"))).alias("all"),
        *(F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS),
    )
    written = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    joined = rows.select("doc_id", "row_no").join(listed, "row_no", "left").withColumn("all", F.coalesce("all", F.array()))
    return joined.select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS),
        F.sha2(written(F.filter("all", lambda s: s["base"])), 256).alias("base_sha256"),
        written("all").alias("spans"),
    )


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents of a source folder."""
    return find_private_data(read_table(spark, source_dir, "documents"))
