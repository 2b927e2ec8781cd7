"""Credentials in texts, judged by how widely each value is copied.

Patterns find candidates. A value that many owners hold is an example from documentation or
a shared template; a value seen with few owners looks live. Everything here is built from
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shared import stored

#: A private key with its header lines, up to its end mark if it has one.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----(?:\s*[A-Z][A-Za-z-]+: (?:[^\n]*\n|\S+)){0,9}"
    r"[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----)?"
)
#: Kind, pattern, group that holds the secret value, and its least length. The kinds up to
#: ``hex`` are the base kinds.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("platform", r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})", 0, 1),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    ("pem", KEY_BLOCK, 0, 1),
]
BASE = ("assign", "access", "hex")
#: One cheap test that every text with a candidate passes.
LIKELY = (
    r"(?:[pP][aA][sS][sS][wW]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]|AKIA"
    r"|[0-9a-f]{32}|gh[pousr]_|xox[abprs]-|AIza|eyJ|-----BEGIN )"
)
#: All kinds in one pattern whose second group is the value of an assignment.
ANY = "|".join(
    f"(?:{pattern[:-2]}{{{least},}}))" if group else f"(?:{pattern})" for _, pattern, group, least in KINDS
)


def _parts(text: Column, pattern: str, group: int) -> Column:
    """A text cut at the matches of a pattern: ``gap`` in front of each match, the ``whole`` match and
    its ``value``. The last part has no match."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    return F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))


def may_hold_secrets(text: Column) -> Column:
    return F.coalesce(text.rlike(LIKELY), F.lit(False))


def _measured(text: Column, rank: int) -> Column:
    """Lengths and hashed value of the parts of one kind; a value that is too short has none."""
    _, pattern, group, least = KINDS[rank]
    matched = F.filter(_parts(text, pattern, group), lambda x: x["whole"].isNotNull())
    return F.transform(matched, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("whole"),
        F.when(F.length(x["value"]) >= least, F.xxhash64(x["value"])).alias("value"),
    ))


def secret_spans(texts: DataFrame) -> DataFrame:
    """``row_id``, ``rank`` (of the kind), ``start``, ``stop`` and ``value`` (hashed) of all candidates in the
    rows' ``parts``: for each kind its matches, leftmost first and without overlap.

    Running lengths of gaps and matches give each place in code points. They are summed over
    rows, not inside an array, so a text with very many matches costs little more than its length."""
    kinds = texts.select("row_id", F.posexplode("parts").alias("rank", "found"))
    each = kinds.select("row_id", "rank", F.posexplode("found").alias("k", "part")).select("row_id", "rank", "k", "part.*")
    stop = F.sum(F.col("gap") + F.col("whole")).over(Window.partitionBy("row_id", "rank").orderBy("k"))
    placed = each.withColumn("stop", stop).where(F.col("value").isNotNull())
    return placed.select("row_id", "rank", (F.col("stop") - F.col("whole")).alias("start"), "stop", "value")


def shared_values(found: DataFrame, min_owners: int, min_repositories: int) -> DataFrame:
    """The values of ``found`` (``value``, ``owner``, ``repo``) that many owners and repositories hold.

    Copies within a repository are removed first, so a value copied into a third of all rows
    is spread over its repositories before it is counted.
    """
    places = found.select("value", "owner", "repo").distinct().groupBy("value", "owner").agg(F.count("*").alias("repos"))
    counts = places.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repos").alias("repositories"))
    wide = counts.where((F.col("owners") >= min_owners) & (F.col("repositories") >= min_repositories))
    return stored(wide.select("value", F.lit(True).alias("shared")), "shared-secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint")


def scan_secrets(docs: DataFrame, min_owners: int = 5, min_repositories: int = 5) -> DataFrame:
    """Secrets of every document (``doc_id``, ``text``, ``source``).

    ``n_assign``, ``n_access``, ``n_hex``: base candidates by kind; ``base_sha256``: digest of
    their listing ``kind:start:end``; ``spans``: the listing of all candidates; ``n_live`` and
    ``n_shared``: candidates whose value looks live or is widely copied. A source is an owner
    and a document a repository. Null and empty texts have no candidates. Repeated rows are
    listed alike and count once as a repository.
    """
    parts = F.when(may_hold_secrets(F.col("text")), F.array(*[_measured(F.col("text"), k) for k in range(len(KINDS))]))
    rows = docs.select("doc_id", F.col("source").alias("owner"), parts.alias("parts"))
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "secret-candidates")
    spans = stored(secret_spans(rows.where(F.col("parts").isNotNull())), "secret-spans")
    held = spans.join(rows.select("row_id", "owner", F.col("doc_id").alias("repo")), "row_id")
    judged = spans.join(shared_values(held, min_owners, min_repositories), "value", "left")
    kind = F.get(F.array(*[F.lit(kind) for kind, *_ in KINDS]), F.col("rank")).alias("kind")
    listed = F.sort_array(F.collect_list(F.struct("start", "rank", "stop", kind, F.coalesce("shared", F.lit(False)).alias("shared"))))
    found = rows.select("doc_id", "row_id").join(judged.groupBy("row_id").agg(listed.alias("spans")), "row_id", "left")
    none = F.array().cast(found.schema["spans"].dataType)
    found = found.select("doc_id", F.coalesce("spans", none).alias("spans"))
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE))
    shared = F.size(F.filter("spans", lambda x: x["shared"])).cast("bigint")
    return found.select(
        "doc_id", *[_count_of(kind).alias(f"n_{kind}") for kind in BASE], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        (F.size("spans") - shared).alias("n_live"), shared.alias("n_shared"),
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[secret]", min_owners: int = 5, min_repositories: int = 5
) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``mask``.

    Widely copied values stay, as do all other columns and all texts without a candidate.
    ``n_chars``, if there, follows the new text. Texts are tested and cut at their candidates once;
    only the parts of texts that have any are joined with the shared values.
    """
    text = F.col("row.text")
    parts = F.when(may_hold_secrets(text), _parts(text, ANY, 2))
    rows = docs.select(F.struct("*").alias("row")).select("row", parts.alias("parts"))
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "secret-texts")
    likely = rows.where(F.size("parts") > 1)
    each = likely.select(
        "row_id", F.col("row.source").alias("owner"), F.col("row.doc_id").alias("repo"), F.posexplode("parts").alias("k", "part")
    )
    value = F.xxhash64(F.when(F.col("part.value") != "", F.col("part.value")).otherwise(F.col("part.whole")))
    each = each.withColumn("value", F.when(F.col("part.whole").isNotNull(), value))
    shared = shared_values(each.where(F.col("value").isNotNull()), min_owners, min_repositories)
    judged = each.select("row_id", "k", "part", "value").join(shared, "value", "left")
    secret = F.when(F.col("value").isNull(), "").when(F.col("shared"), F.col("part.whole")).otherwise(mask)
    ordered = F.sort_array(F.collect_list(F.struct("k", F.concat(F.coalesce("part.gap", F.lit("")), secret).alias("text"))))
    clean = judged.groupBy("row_id").agg(F.array_join(F.transform(ordered, lambda x: x["text"]), "").alias("clean"))
    cleaned = likely.select("row_id", "row").join(clean, "row_id")
    columns = [
        F.col("clean").alias(c) if c == "text"
        else F.length("clean").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c)
        for c in docs.columns
    ]
    untouched = rows.where(F.coalesce(F.size("parts"), F.lit(0)) <= 1)
    return untouched.select("row.*").unionByName(cleaned.select(*columns))
