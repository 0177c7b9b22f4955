"""Pseudonymise a corpus by replacing each PII entity with a consistent surrogate.

Only documents that contain a mention are materialised and shuffled. The rest are scanned and passed through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.staging import materialize, stage_table
from tierlens.llm.privacy import detection
from tierlens.llm.privacy.surrogates import build_surrogate_table
from tierlens.llm.support.skew import salted_lookup

SECRET_CONF_KEY = "spark.tierlens.surrogateSecret"


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _apply_mention_pattern(regex_fn: Callable[[Column, str], Column]) -> Column:
    """Apply `regex_fn(text, pattern)`. In documents with a full name, any capitalised word is a candidate mention."""
    text = F.col("row.text")
    has_names = F.size("full_names") > 0
    return F.when(
        has_names, regex_fn(text, detection.STRUCTURED_OR_WORD_PATTERN)
    ).otherwise(regex_fn(text, detection.STRUCTURED_PATTERN))


def _extract_mentions(flagged_docs: DataFrame) -> DataFrame:
    """Return `(row_id, place, label, body, kind, value)` per mention. `kind` and `value` are null for non-name words."""
    name_words = (
        flagged_docs.select("row_id", F.explode("full_names").alias("name"))
        .select("row_id", F.inline(detection.split_full_name(F.col("name"))))
        .groupBy("row_id", F.lower("word").alias("word"))
        .agg(F.min("kind").alias("name_kind"))
    )
    mention, kind = F.col("mention"), F.col("kind")
    candidates = flagged_docs.select(
        "row_id",
        F.posexplode(_apply_mention_pattern(detection.matches)).alias(
            "place", "mention"
        ),
    )
    return (
        candidates.withColumn("word", F.lower(mention))
        .join(name_words, ["row_id", "word"], "left")
        .withColumn(
            "kind",
            F.coalesce("name_kind", detection.classify_structured_mention(mention)),
        )
        .withColumn("label", detection.extract_label(mention, kind))
        .withColumn("body", F.substr(mention, F.length("label") + 1))
        .withColumn("value", detection.canonicalize(F.col("body"), kind))
        .select("row_id", "place", "label", "body", "kind", "value")
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the punctuation and case of the original mention."""
    body, kind, surrogate = map(F.col, ("body", "kind", "surrogate"))
    punctuated = _interleave(F.split(body, r"\w"), detection.matches(surrogate, r"\w"))
    formatted = (
        F.when(kind.isNull(), body)
        .when(kind.isin(*detection.PUNCTUATED_KINDS), punctuated)
        .otherwise(surrogate)
    )
    is_uppercase = kind.isin(
        *detection.CASE_INSENSITIVE_KINDS, *detection.NAME_KINDS
    ) & (body == F.upper(body))
    return F.concat(
        "label", F.when(is_uppercase, F.upper(formatted)).otherwise(formatted)
    )


def _build_edits(mentions: DataFrame, key: str) -> DataFrame:
    """Build an `edits` array per `row_id` with each mention's replacement `text` and `kind`, ordered by position."""
    pii_mentions = mentions.filter("kind IS NOT NULL")
    non_pii_words = mentions.filter("kind IS NULL")
    entities = stage_table(pii_mentions.select("kind", "value").distinct(), "entities")
    surrogates = build_surrogate_table(entities, key)
    edit = F.struct("place", _format_surrogate().alias("text"), "kind")
    return (
        salted_lookup(pii_mentions, surrogates, ["kind", "value"], ["row_id"])
        .unionByName(non_pii_words, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )


def replace_personal_data(
    documents: DataFrame, key: str | None = None, report: str | None = None
) -> DataFrame:
    """Return all rows of `documents` with the PII in `text` replaced by surrogates.

    Covers email, street, IP and MAC addresses; phone, card, bank account and national ID numbers; access
    and private keys; JWTs and bearer tokens; passwords in URLs; secret assignments; and names found by
    `detection.extract_full_names`. Once a name is detected in a document, every capitalised occurrence of
    its words in that document is replaced; initials and particles are preserved. Each entity maps to one
    unique surrogate across the corpus, formatted to match the punctuation and case of each mention.

    Surrogates are derived from `key`, falling back to the `spark.tierlens.surrogateSecret` config; one is
    required. With the same key, an entity gets the same surrogate in two batches unless it collides with
    an entity present in only one of them. Collisions are rare for long values but common for names. The
    key appears in the query plan, so protect event logs as you would the corpus. The original values
    remain in scratch storage until the enclosing `scratch_scope` exits.

    Null and empty texts, and texts without mentions, are unchanged. Texts are searched in full regardless
    of length. IDs are not used, so null IDs, duplicate IDs and duplicate rows are preserved. Other columns
    are unchanged, except that `n_chars`, if present, is recomputed for rewritten texts. If `report` is set,
    that column is added or overwritten with the kind of each replaced mention. Empty input gives empty output.
    """
    if not (key := key or documents.sparkSession.conf.get(SECRET_CONF_KEY, None)):
        raise ValueError(
            f"surrogates need a secret key: pass one, or set {SECRET_CONF_KEY}"
        )
    has_pii = F.coalesce(
        F.col("text").rlike(detection.ANY_MENTION_PATTERN), F.lit(False)
    )
    flagged_docs = materialize(
        documents.filter(has_pii).select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct("*").alias("row"),
            F.array_distinct(detection.extract_full_names(F.col("text"))).alias(
                "full_names"
            ),
        )
    )
    edits = _build_edits(stage_table(_extract_mentions(flagged_docs), "mentions"), key)

    empty_array = F.array().cast("array<string>")
    text = _interleave(
        _apply_mention_pattern(F.split), F.coalesce("edits.text", empty_array)
    )
    rewritten_docs = flagged_docs.join(edits, "row_id", "left").withColumn("text", text)
    row = F.col("row").withField("text", F.col("text"))
    clean_docs = documents.filter(~has_pii)
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    if report:
        row = row.withField(
            report, F.array_compact(F.coalesce("edits.kind", empty_array))
        )
        clean_docs = clean_docs.withColumn(report, empty_array)
    return clean_docs.union(rewritten_docs.select(row.alias("row")).select("row.*"))
