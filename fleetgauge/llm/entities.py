"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetgauge.llm.spans import let, match_spans

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class EntityKind:
    """An entity type defined by a Java regex ``pattern`` and an ``is_valid`` check on each match.

    Texts that do not contain the substring ``needs`` are skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    needs: str = ""

    @classmethod
    def of_names(cls, name: str, terms: Sequence[str]) -> "EntityKind":
        """Create a kind that matches whole words or phrases case-insensitively, such as diagnoses or person names."""
        alternation = (
            "|".join(map(re.escape, sorted(filter(None, terms), key=len, reverse=True)))
            or "(?!)"
        )
        return cls(
            name,
            f"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternation})(?![{TERM_CHARACTERS}])",
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
        return length(digits).between(14, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), has_valid_length_and_checksum)


# Possessive quantifiers stop Java's regex engine from recursing once per repetition, and the lookbehinds stop it from
# retrying inside a run that has just failed to match. Neither changes what matches.
PII_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        needs="+",
    ),
)


def find_entity_spans(
    text: Column, kinds: Sequence[EntityKind] = PII_ENTITY_KINDS
) -> Column:
    """Return each entity's ``kind``, ``start``, ``end`` and ``value``, sorted by start and then by order in ``kinds``.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped, and its substrings
    are not retried. Entities of different kinds may overlap.
    """

    def find_ranked_spans(rank: int, kind: EntityKind) -> Column:
        def with_sort_key(span: Column) -> Column:
            fields = [span[name].alias(name) for name in ("start", "end", "value")]
            entity = struct(lit(kind.name).alias("kind"), *fields)
            return struct(fields[0], lit(rank).alias("rank"), entity.alias("entity"))

        search_text = (
            when(text.contains(kind.needs), text).otherwise("") if kind.needs else text
        )
        valid_spans = F.filter(
            match_spans(search_text, kind.pattern),
            lambda span: kind.is_valid(span["value"]),
        )
        return transform(valid_spans, with_sort_key)

    return sort_array(
        concat(*(find_ranked_spans(rank, kind) for rank, kind in enumerate(kinds)))
    )["entity"]
