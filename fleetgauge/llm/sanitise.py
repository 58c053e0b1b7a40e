"""Redact PII and the terms that would disclose it (Sánchez and Batet, "C-sanitized", 2016).

Masking a phone number is of little use if the name next to it co-occurs with no other number. An entity c has
information content -log p(c), of which a term t reveals log(p(c | t) / p(c)). The fraction revealed is the term's
*disclosure*. Both probabilities are estimated from the whole corpus, where t co-occurs with c if it appears within
a context window around it. Duplicate passages count as a single observation.

Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from fleetgauge.llm.entities import (
    PII_ENTITY_KINDS,
    TERM_CHARACTERS,
    EntityKind,
    find_entity_spans,
)
from fleetgauge.llm.relational import (
    DOCUMENT_KEY,
    keyed,
    apply_bloom_filter,
    clean_text,
    with_findings,
)
from fleetgauge.llm.spans import (
    with_previous_max_end,
    let,
    match_spans,
    replace_spans,
    with_slicer,
)
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
_COMPLETE_TERM_PATTERN = (
    f"(?<=[^{TERM_CHARACTERS}])[{TERM_CHARACTERS}]++(?=[^{TERM_CHARACTERS}])"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entity kinds to protect and the disclosure thresholds for redacting terms.

    A term is redacted if its disclosure is at least ``generalise_at`` and p(entity | term) exceeds ``confidence``.
    Below ``remove_at`` it is replaced with a more general word, if it has one that is not itself redacted. Otherwise
    it is removed. ``window`` is the number of context characters on either side of an entity.
    """

    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS
    window: int = 60
    confidence: float = 0.5
    generalise_at: float = 0.8
    remove_at: float = 0.99
    marker: str = "[REMOVED]"


def with_sanitised_text(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``replacement``) and the ``sanitised`` text.

    Each entity is replaced with its kind, such as ``[EMAIL]``. A disclosing term (a case-insensitive run of letters
    and digits) is redacted wherever it occurs outside an entity, with kind ``generalised`` or ``removed``.
    ``taxonomy`` maps a ``term`` to its ``general`` word, taking the minimum if there are several; numbers default to
    ``[NUMBER]``. Spans use end-exclusive code point offsets and are ordered by start, then kind.

    Null and empty texts have no spans and are left unchanged. Duplicate rows are treated like any other copied text,
    ids may be null, and empty input produces empty output.
    """
    texts = keyed(docs.select("doc_id", "text")).withColumn("text", clean_text())
    mentions = materialize(_find_mentions(texts, policy))
    disclosing_terms = _with_replacement(
        materialize(_score_disclosures(texts, mentions, policy)), policy, taxonomy
    )

    # Most disclosing terms occur only near their entity, so rescan the corpus just for the rest.
    context_terms = mentions.select(*DOCUMENT_KEY, explode("terms").alias("term"))
    corpus_terms = apply_bloom_filter(
        _extract_document_terms(texts),
        "term",
        disclosing_terms.filter("occurs_elsewhere"),
    )
    occurrences = lookup(
        union_by_name(context_terms, corpus_terms), disclosing_terms, "term"
    )
    redaction = struct("term", "kind", "replacement")
    doc_findings = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_set(redaction).alias("findings")
    )

    annotated = with_findings(
        docs,
        doc_findings,
        "spans",
        lambda text, findings: _collect_spans(clean_text(text), findings, policy),
    )
    sanitised = replace_spans(
        col("text"), col("spans"), lambda span: span["replacement"]
    )
    return annotated.withColumn("sanitised", sanitised)


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` the policy redacts and its maximum ``disclosure``, for review."""
    texts = keyed(docs.select("doc_id", "text")).withColumn("text", clean_text())
    return _score_disclosures(
        texts, materialize(_find_mentions(texts, policy)), policy
    ).select("term", "disclosure")


def _extract_document_terms(texts: DataFrame) -> DataFrame:
    terms = array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))
    return texts.select(*DOCUMENT_KEY, explode(terms).alias("term"))


def _find_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per ``entity`` mention, with the ``terms`` fully contained in its context window."""
    # Read one extra character to detect whether a term ends at the window boundary. Padding keeps this in bounds.
    margin = policy.window + 1
    padded = concat(lit(" " * margin), "text", lit(" " * margin))

    def build_mention(
        span: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        contexts = (
            slice_text(start, start + margin)
            for start in (span["start"], span["end"] + margin)
        )
        terms = concat(
            *(
                regexp_extract_all(lower(context), lit(_COMPLETE_TERM_PATTERN), 0)
                for context in contexts
            )
        )
        entity = xxhash64(span["kind"], lower(span["value"]))
        return struct(entity.alias("entity"), array_distinct(terms).alias("terms"))

    def build_mentions(spans: Column) -> Column:
        mentions = with_slicer(
            padded,
            lambda slice_text: transform(
                spans, lambda span: build_mention(span, slice_text)
            ),
        )
        return when(size(spans) > 0, mentions)

    indexed = texts.withColumn("row", monotonically_increasing_id())
    return indexed.select(
        *DOCUMENT_KEY,
        "row",
        inline(let(find_entity_spans(col("text"), policy.kinds), build_mentions)),
    )


def _score_disclosures(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    n_docs = count_distinct("row")
    n_observations = least(count_distinct("passage"), n_docs)
    passages = mentions.withColumn("passage", xxhash64("terms"))
    entity_counts = passages.groupBy("entity").agg(n_observations.alias("of_entity"))
    cooccurrences = (
        passages.withColumn("term", explode("terms"))
        .groupBy("entity", "term")
        .agg(n_observations.alias("together"), n_docs.alias("documents_together"))
    )

    doc_frequencies = (
        _extract_document_terms(texts)
        .groupBy("term")
        .agg(count("*").alias("documents"))
    )
    n_term_only = greatest(col("documents") - col("documents_together"), lit(0))
    posterior = col("together") / (col("together") + n_term_only)
    # Add one to the document count so an entity mentioned in every document still has nonzero information content.
    prior = col("of_entity") / (texts.count() + 1)
    disclosure = 1 - log(posterior) / log(prior)
    return (
        lookup(lookup(cooccurrences, entity_counts, "entity"), doc_frequencies, "term")
        .filter((posterior > policy.confidence) & (disclosure >= policy.generalise_at))
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            (F.min(n_term_only) > 0).alias("occurs_elsewhere"),
        )
    )


def _with_replacement(
    terms: DataFrame, policy: DisclosurePolicy, taxonomy: DataFrame | None
) -> DataFrame:
    general_term = when(col("term").rlike(r"^\p{N}+$"), "[NUMBER]")
    if taxonomy is not None:
        candidates = taxonomy.select(
            lower("term").alias("term"), "general", lower("general").alias("offered")
        )
        safe_candidates = lookup(
            candidates, terms.select(col("term").alias("offered")), "offered", "anti"
        )
        terms = lookup(
            terms,
            safe_candidates.groupBy("term").agg(F.min("general").alias("general")),
            "term",
            "left",
        )
        general_term = coalesce("general", general_term)
    general_term = when(col("disclosure") < policy.remove_at, general_term)
    kind = when(general_term.isNull(), REMOVED).otherwise(GENERALISED)
    replacement = coalesce(general_term, lit(policy.marker))
    return terms.select(
        "term", "occurs_elsewhere", kind.alias("kind"), replacement.alias("replacement")
    )


def _collect_spans(
    text: Column, redactions: Column, policy: DisclosurePolicy
) -> Column:
    """Return all entity spans, plus the spans of terms in ``redactions`` that are not covered by an entity."""

    def build_span(
        bounds: Column, order: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = dict(
            start=bounds["start"],
            order=order,
            end=bounds["end"],
            kind=kind,
            replacement=replacement,
        )
        return struct(*(value.alias(name) for name, value in fields.items()))

    def build_entity_span(entity: Column, index: Column) -> Column:
        return build_span(
            entity, index, entity["kind"], format_string("[%s]", upper(entity["kind"]))
        )

    def build_term_span(word: Column, sorted_terms: Column) -> Column:
        def build_if_matched(match: Column) -> Column:
            return when(
                match.isNotNull(),
                build_span(word, lit(term_order), match["kind"], match["replacement"]),
            )

        return let(_lookup_term(sorted_terms, lower(word["value"])), build_if_matched)

    def find_term_spans(sorted_terms: Column) -> Column:
        return array_compact(
            transform(
                match_spans(text, _TERM_PATTERN),
                lambda word: build_term_span(word, sorted_terms),
            )
        )

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(prev_end: Callable[[Column], Column]) -> Column:
            return F.filter(
                spans,
                lambda span, index: (span["order"] < term_order)
                | (span["end"] > prev_end(index)),
            )

        return with_previous_max_end(spans, filter_spans)

    def to_output_span(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        )

    term_order = 2**31 - 1
    entities = transform(
        let(text, lambda bound: find_entity_spans(bound, policy.kinds)),
        build_entity_span,
    )
    terms = when(
        redactions.isNotNull(), let(sort_array(redactions), find_term_spans)
    ).otherwise(array())
    return transform(
        let(sort_array(concat(entities, terms)), drop_covered_terms), to_output_span
    )


def _lookup_term(sorted_terms: Column, target: Column) -> Column:
    """Binary-search a sorted array for the element whose ``term`` equals ``target``. Return null if there is none."""

    def search(term: Column) -> Column:
        def advance(low: Column, bit: Column) -> Column:
            next_low = low + call_function("shiftleft", lit(1), bit)
            return when(
                get(sorted_terms, next_low - 1)["term"] < term, next_low
            ).otherwise(low)

        bits = sequence(log2(size(sorted_terms)).cast("int"), lit(0))
        candidate = get(sorted_terms, aggregate(bits, lit(0), advance))
        return let(candidate, lambda element: when(element["term"] == term, element))

    return let(target, search)
