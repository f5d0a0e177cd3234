"""Personal data in documents: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have fixed forms.  They also
teach where identifiers stand: the words before them become patterns, patterns are
scored by the share of known identifiers among all that follow them, and good
patterns vouch for identifiers of unknown form.  The scores pass back and forth
between patterns and identifiers a few times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.groups import fixed

# A match can only begin where a run of its characters begins or where the last match ended, and no
# repetition gives back what it took; so every text takes time in proportion to its length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A token that holds a digit.
TOKEN = r"(?<![A-Za-z0-9._+/-])[A-Za-z._+/-]*+[0-9][A-Za-z0-9._+/-]*+"

KINDS = ("email", "ip", "card", "phone", "id")
MIN_INSTANCES = 3  # different identifiers that a pattern needs
CONFIDENCE = 0.8
TURNS = 3

_SPANS = "array<struct<start:int,kind:int,stop:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))


def _is_card(match: Column) -> Column:
    digits = F.reverse(_digits(match))
    # A doubled digit above 9 counts as the sum of its own digits.
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.lit(0)
    for at in range(1, 20):
        digit = F.substring(digits if at % 2 else doubled, at, 1)
        total = total + F.coalesce(digit.try_cast("int"), F.lit(0))
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _spans(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Places of the valid matches, from the lengths of the matches and of the pieces between them."""
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        stop = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")))
        found = F.when(F.coalesce(valid(pair["match"]), F.lit(False)), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(none)


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))),
        ",",
    )


def _tokens(rows: DataFrame) -> DataFrame:
    """Identifiers of known form and other tokens with a digit, with the words before them.

    Columns: (id, version, start, stop, token, known, patterns).  A known one that begins
    inside another teaches nothing, as the words before it are part of the other.
    """
    text = F.col("text")
    covers = lambda b, at: (b["start"] < at) & (b["stop"] > at)
    seeds = F.filter("base", lambda s: ~F.exists("base", lambda b: covers(b, s["start"])))
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (b["stop"] > s["start"]))
    others = F.filter(_spans(text, TOKEN, 4, lambda m: m.isNotNull()), free)
    placed = rows.select("id", "version", "text", F.explode(F.concat(seeds, others)).alias("s"))
    before = F.expr("substring(text, greatest(1, s.start - 59), least(60, s.start))")
    near = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    last = F.element_at(near, -1)
    return placed.select(
        "id", "version", "s.start", "s.stop",
        F.expr("substring(text, s.start + 1, s.stop - s.start)").alias("token"),
        (F.col("s.kind") != 4).alias("known"),
        F.when(F.size(near) >= 2, F.array(last, F.concat_ws(" ", F.element_at(near, -2), last)))
        .when(F.size(near) == 1, F.array(last))
        .otherwise(F.array().cast("array<string>"))
        .alias("patterns"),
    )


def _discovered(tokens: DataFrame) -> DataFrame:
    """Tokens of unknown form that a confident pattern precedes."""
    edges = fixed(
        tokens.select("token", "known", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "token")
        .agg(F.max("known").alias("known")),
        "identifier_patterns",
    )
    scored = edges.select("pattern", "token", "known", F.col("known").cast("double").alias("score"))
    for _ in range(TURNS):
        patterns = (
            scored.groupBy(F.xxhash64("pattern").alias("h"), "pattern")
            .agg(F.avg("score").alias("trust"), F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= MIN_INSTANCES) & (F.col("trust") >= CONFIDENCE))
            .select("pattern", "trust")
        )
        vouched = edges.join(patterns, "pattern").groupBy("token").agg(F.max("trust").alias("trust"))
        scored = fixed(
            edges.join(vouched, "token", "left").select(
                "pattern", "token", "known",
                F.when(F.col("known"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("score"),
            ),
            "identifier_patterns",
        )
    good = scored.where("not known and score > 0").select("token").distinct()
    return tokens.where("not known").join(good, "token")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each document: (id, base, spans).

    ``base`` holds the spans of known form and ``spans`` those and the discovered
    ones, each as (start, kind, stop) in characters, sorted; ``kind`` indexes
    ``KINDS``.  Forms are matched from the left without overlap within a kind, and
    matches that fail their check (IP parts up to 255, card numbers of 12 to 19
    digits that pass the Luhn test, phone numbers of 9 to 15 digits) are dropped.
    NULL and empty texts have no spans.  Rows that repeat id and text get the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("version", F.xxhash64("text"))
    text = F.col("text")
    always = lambda m: m.isNotNull()
    rows = source.select(
        "id", "version", "text",
        F.array_sort(
            F.concat(
                _spans(text, EMAIL, 0, always), _spans(text, IP, 1, _is_ip),
                _spans(text, CARD, 2, _is_card), _spans(text, PHONE, 3, _is_phone),
            )
        ).alias("base"),
    )
    base = fixed(rows.select("id", "version", "base"), "personal_data")
    tokens = fixed(_tokens(rows), "identifier_tokens")
    span = F.struct("start", F.lit(4).alias("kind"), "stop")
    more = (
        _discovered(tokens)
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.collect_set(span).alias("more"))
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return base.join(more, same, "left").select(
        "id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPANS)))).alias("spans")
    )


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(docs).select(
        F.col("id").alias("doc_id"),
        *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
