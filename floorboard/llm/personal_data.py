"""Detect and mask personal data (PII) and the terms that could disclose it, using only Spark SQL.

Regular expressions match the protected entities: e-mail addresses, IP addresses, card and phone
numbers, and any names or topics supplied by the caller. Masking them is not enough if another word,
such as the owner's name, almost always co-occurs with one of them. Following Sánchez and Batet,
"C-sanitized" (2016), a term t discloses the fraction

    PMI(c; t) / IC(c)  =  log(P(c | t) / P(c)) / log(1 / P(c))

of the information in an entity c, with probabilities estimated from corpus-wide document
frequencies. A term that reaches the disclosure threshold is generalised to its prefix, or removed
if the prefix also reaches it.
"""

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorboard.llm.frames import digest, select_id_and_text
from floorboard.operators.joins import (
    null_safe_join,
    semi_join,
    bloom_semi_join,
    union_by_name,
)
from floorboard.sources.scratch import materialize

# Patterns by entity kind, in tie-break order. The lookbehinds and possessive quantifiers do not
# affect the matches. They keep matching linear and avoid stack overflows on long alphanumeric runs.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROTECTED, TERM = "protected", "term"
STEM_LENGTH = 3
REDACTION_MARKER = "[REMOVED]"

_SPAN_KINDS = [*PII_PATTERNS, PROTECTED, TERM]
_WORD = r"[\p{L}\p{M}]+"
_SEPARATOR_AND_WORD = r"\G[^\p{L}\p{M}]*+[\p{L}\p{M}]++"


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 3,
    context_words: int | None = None,
    protected: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for each row.

    A span has a ``kind`` (a ``PII_PATTERNS`` key, ``protected`` or ``term``), a ``start`` and an
    exclusive ``end`` in code points, and a ``replacement``. Spans are ordered by start, then kind,
    and may overlap. Within a kind, matches are leftmost and non-overlapping; matches that fail
    validation are dropped.

    ``protected`` lists additional entities, such as people or diagnoses. They are matched as whole
    words, longest first, ignoring differences in case and whitespace. Blank entries are ignored.

    A term and an entity co-occur if they appear anywhere in the same text. A term is disclosing if
    they co-occur in at least ``min_texts`` distinct texts and its disclosure is at least
    ``max_disclosure``. One text is enough for a word within the entity itself, such as the name in
    an address, since that co-occurrence is not coincidental. A disclosing term identifies its
    entity even where the entity is absent, so it is replaced in every document, except inside an
    entity.

    ``context_words`` limits co-occurrence to that many words on either side of the entity,
    stopping at the next match of the same pattern.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows get the same
    result; they count towards document frequencies but not as distinct texts. ``doc_id`` may be
    null or non-unique. Other columns are ignored.
    """
    protected_patterns = _build_protected_patterns(protected)
    texts = select_id_and_text(docs).withColumn("text_key", digest("text"))
    candidate_texts = materialize(
        texts.filter(
            F.col("text").rlike("|".join(["[0-9@]", *protected_patterns.values()]))
        )
        .groupBy("text_key", "text")
        .agg(F.count("*").alias("copies")),
        "suspect-texts",
    )
    patterns = (PII_PATTERNS | protected_patterns).items()
    mentions_by_kind = [
        _find_mentions(candidate_texts, *entry, context_words or 0)
        for entry in patterns
    ]
    mentions = materialize(union_by_name(*mentions_by_kind), "mentions")
    contexts = (
        _build_document_contexts(candidate_texts, mentions, min_texts)
        if context_words is None
        else mentions
    )
    disclosing_terms = materialize(
        _find_disclosing_terms(texts, mentions, contexts, max_disclosure, min_texts),
        "terms",
    )
    entity_spans = mentions.withColumn(
        "replacement", F.expr("concat('[', upper(kind), ']')")
    )
    term_spans = _find_term_spans(texts, disclosing_terms)
    edits = _collect_edits(
        union_by_name(entity_spans.select(term_spans.columns), term_spans)
    )
    return null_safe_join(texts, edits, ["text_key"], "left").select(
        "doc_id",
        F.coalesce("edits.span", F.array()).alias("spans"),
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(_apply_edits())
        .alias("text"),
    )


def _build_protected_patterns(protected: Sequence[str]) -> dict[str, str]:
    """Return a ``PII_PATTERNS``-style entry matching all protected entities, or ``{}`` if none."""
    names = sorted(
        {" ".join(name.split()) for name in protected} - {""}, key=len, reverse=True
    )
    alternation = "|".join(r"\s++".join(map(re.escape, name.split())) for name in names)
    return {PROTECTED: rf"(?iU:(?<!\w)(?:{alternation})(?!\w))"} if names else {}


def _is_valid(kind: str, match: Column) -> Column:
    digits = _extract_digits(match)
    if kind == "ip":
        return F.forall(
            F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
        )
    if kind == "card":
        return F.when(
            F.length(digits).between(12, 19), _luhn_sum(F.reverse(digits)) % 10 == 0
        )
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn_sum(reversed_digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(
        F.transform(F.split(reversed_digits, ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*"))


def _terms_and_stems(words: Column | str) -> Column:
    terms = F.transform(F.array_distinct(words), lambda word: F.lower(word))
    return F.array_distinct(
        F.flatten(F.transform(terms, lambda term: F.array(term, _stem(term))))
    )


def _cumulative_end_offset(length: Column) -> Column:
    running_window = (
        Window.partitionBy("text_key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(length).over(running_window)


def _find_mentions(
    candidate_texts: DataFrame, kind: str, pattern: str, context_words: int
) -> DataFrame:
    """Return each valid match with its offsets, ``entity``, ``own_terms`` and ``context``."""

    def parse_gap(gap: Column) -> Column:
        return F.struct(
            F.length(gap).alias("length"), _extract_matches(gap, _WORD).alias("words")
        )

    def with_context(match: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        nearest_first = (F.reverse(before["words"]), after["words"])
        context = F.concat(
            *[F.slice(words, 1, context_words) for words in nearest_first]
        )
        return F.struct(
            match.alias("match"), before["length"].alias("gap"), context.alias("near")
        )

    match = F.col("match")
    gaps = F.transform(F.split("text", pattern), parse_gap)
    normalised = F.lower(F.regexp_replace(match, r"(?U)\s+", " "))
    canonical_form = _extract_digits(match) if kind in ("card", "phone") else normalised
    return (
        candidate_texts.filter(F.col("text").rlike(pattern))
        .withColumns({"matches": _extract_matches("text", pattern), "gaps": gaps})
        .select(
            "text_key",
            "copies",
            F.posexplode(F.transform("matches", with_context)).alias("n", "found"),
        )
        .select("text_key", "copies", "n", "found.*")
        .withColumn("end", _cumulative_end_offset(F.col("gap") + F.length(match)))
        .filter(_is_valid(kind, match))
        .select(
            "text_key",
            "copies",
            F.lit(kind).alias("kind"),
            (F.col("end") - F.length(match)).alias("start"),
            "end",
            digest(F.concat(F.lit(kind), canonical_form)).alias("entity"),
            _terms_and_stems(_extract_matches(match, _WORD)).alias("own_terms"),
            _terms_and_stems("near").alias("context"),
        )
    )


def _build_document_contexts(
    candidate_texts: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """Return a row per ``entity`` and text containing it, with all the text's terms as ``context``.

    Entities in fewer than ``min_texts`` texts are skipped. Entities that occur in exactly the same
    texts have the same disclosure for any term, so only one representative is kept. The words of a
    repeated address list are then processed once rather than once per address.
    """
    entity_texts = mentions.select("entity", "text_key").distinct()
    key_hashes = [F.xxhash64(F.substring("text_key", start, 8)) for start in (1, 9)]
    representatives = (
        entity_texts.groupBy("entity")
        .agg(
            F.count("*").alias("texts"),
            F.struct(*map(F.bit_xor, key_hashes)).alias("which"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy("texts", "which")
        .agg(F.min("entity").alias("entity"))
    )
    by_text = semi_join(entity_texts, representatives, ["entity"]).groupBy("text_key")
    entities_per_text = materialize(
        by_text.agg(F.collect_list("entity").alias("entities")), "entity-texts"
    )
    return (
        bloom_semi_join(candidate_texts, entities_per_text, ["text_key"])
        .join(entities_per_text, "text_key")
        .withColumn("context", _terms_and_stems(_extract_matches("text", _WORD)))
        .select("text_key", "copies", "context", F.explode("entities").alias("entity"))
    )


def _find_disclosing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    contexts: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return each ``term`` reaching ``max_disclosure`` for any entity, with its ``replacement``."""

    def count_documents(
        df: DataFrame, count_col: str, *keys: str, min_texts: int = 1
    ) -> DataFrame:
        return (
            df.select(*keys, "text_key", "copies")
            .distinct()
            .groupBy(*keys)
            .agg(F.sum("copies").alias(count_col), F.count("*").alias("texts"))
            .filter(F.col("texts") >= min_texts)
            .drop("texts")
        )

    def count_cooccurrences(df: DataFrame, terms_col: str, min_texts: int) -> DataFrame:
        cooccurrences = df.withColumn("term", F.explode(terms_col))
        return count_documents(
            cooccurrences, "both", "entity", "term", min_texts=min_texts
        )

    entity_counts = count_documents(mentions, "with_entity", "entity")
    pair_counts = materialize(
        union_by_name(
            count_cooccurrences(contexts, "context", min_texts),
            count_cooccurrences(mentions, "own_terms", 1),
        ),
        "term-pairs",
    )
    doc_terms = texts.select(
        F.explode(_terms_and_stems(_extract_matches("text", _WORD))).alias("term")
    )
    term_counts = (
        bloom_semi_join(doc_terms, pair_counts, ["term"])
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    # An entity present in every document has zero information content, so no term can disclose it.
    information_content = F.log(texts.count() / F.col("with_entity"))
    conditional_information = F.log(F.greatest("with_term", "both") / F.col("both"))
    disclosing_terms = materialize(
        null_safe_join(
            null_safe_join(pair_counts, entity_counts, ["entity"]),
            term_counts,
            ["term"],
        )
        .filter(
            1 - F.try_divide(conditional_information, information_content)
            >= max_disclosure
        )
        .select("term")
        .distinct(),
        "disclosing",
    )
    stems = disclosing_terms.select(
        F.col("term").alias("stem"), F.lit(REDACTION_MARKER).alias("removal")
    )
    words = disclosing_terms.withColumn("stem", _stem(F.col("term"))).filter(
        "term != stem"
    )
    short_term_redaction = F.when(F.length("term") <= STEM_LENGTH, REDACTION_MARKER)
    return null_safe_join(words, stems, ["stem"], "left").select(
        "term", F.coalesce("removal", short_term_redaction, "stem").alias("replacement")
    )


def _find_term_occurrences(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Collect occurrences of disclosing terms per text as ``uses``, ordered by word index ``n``."""
    words = texts.select(
        "text_key", F.posexplode(_extract_matches("text", _WORD)).alias("n", "word")
    ).withColumn("term", F.lower("word"))
    occurrence = F.struct("n", F.length("word").alias("letters"), "replacement")
    return (
        null_safe_join(
            bloom_semi_join(words, disclosing_terms, ["term"]),
            disclosing_terms,
            ["term"],
        )
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(occurrence)).alias("uses"))
    )


def _find_term_spans(texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the spans of disclosing terms. Most texts without any are pruned before the shuffle."""

    def with_offset_delta(occurrence: Column, index: Column) -> Column:
        words_consumed = F.coalesce(F.get("uses", index - 1)["n"] + 1, F.lit(0))
        tokens_since_previous = F.slice(
            "pieces", words_consumed + 1, occurrence["n"] + 1 - words_consumed
        )
        return occurrence.withField(
            "stretch", F.length(F.array_join(tokens_since_previous, ""))
        )

    occurrences = materialize(
        _find_term_occurrences(texts, disclosing_terms), "term-uses"
    )
    return (
        bloom_semi_join(texts, occurrences, ["text_key"])
        .select("text_key", "text")
        .distinct()
        .join(occurrences, "text_key")
        .withColumn("pieces", _extract_matches("text", _SEPARATOR_AND_WORD))
        .select("text_key", F.inline(F.transform("uses", with_offset_delta)))
        .withColumn("end", _cumulative_end_offset(F.col("stretch")))
        .selectExpr(
            "text_key",
            f"'{TERM}' AS kind",
            "end - letters AS start",
            "end",
            "replacement",
        )
    )


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted ``edits``: a ``span`` and the maximum preceding end (``covered``)."""
    rank = F.array_position(F.lit(_SPAN_KINDS), F.col("kind")).alias("rank")
    span_window = Window.partitionBy("text_key").orderBy("start", rank)
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    return (
        spans.withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
        .filter((F.col("kind") != TERM) | (F.col("end") > F.col("covered")))
        .groupBy("text_key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", rank, "covered", span))
            ).alias("edits")
        )
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``text``. Fixed-width UTF-32 allows slicing without a scan from the start."""

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32_text, 4 * start.cast("int") + 1, 4 * (end - start).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def render_edit(edit: Column) -> Column:
            replacement = F.when(
                edit["span"]["end"] > edit["covered"], edit["span"]["replacement"]
            )
            return F.concat_ws(
                "", slice_text(edit["covered"], edit["start"]), replacement
            )

        suffix = slice_text(F.array_max("edits.span.end"), F.length("text"))
        return F.concat_ws("", F.transform("edits", render_edit), suffix)

    return F.array_join(F.transform(F.array(F.encode("text", "UTF-32")), redact), "")
