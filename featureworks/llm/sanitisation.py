"""Removing personal data, and the ordinary words that would give it away. All of it is built from SQL functions.

Protected entities are the values that patterns find, such as email addresses. A term discloses an entity to the
degree that their pointwise mutual information approaches the entity's information content (Sanchez and Batet, 2016):

    disclosure = log(p(entity, term) / (p(entity) * p(term))) / -log(p(entity))

This is 0 for an unrelated term, and 1 for a term found only in the entity's documents. The probabilities are shares of
all documents. A term that discloses too much is generalised to its first letters, or removed if even those do.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.llm.expressions import (
    find_all,
    let,
    find_match_spans,
    replace_spans,
    running,
    text_digest,
    with_text_slicer,
)
from featureworks.llm.rows import pack_columns, unpack_columns
from featureworks.operators.lookups import adaptive_skew_join
from featureworks.session import get_shuffle_partitions
from featureworks.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
STEM_MARK = "*"
ENTITIES_PER_PART = 32
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class EntityKind:
    """A kind of protected value: the leftmost, non-overlapping matches of a Java pattern that pass ``is_valid``.

    ``hint`` is a cheaper pattern that is found in every text with a valid match.
    """

    name: str
    pattern: str
    hint: str | None = None
    is_valid: Callable[[Column], Column] = F.isnotnull

    def may_occur(self, text: Column) -> Column:
        """False where ``text`` certainly holds no value of this kind."""
        return text.rlike(self.hint or self.pattern)


def _extract_digits(value: Column) -> Column:
    return find_all(value, "[0-9]")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.reverse(_extract_digits(value)), luhn_term),
        F.lit(0),
        lambda total, n: total + n,
    )
    return F.size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(10, 15)


# Possessive repeats keep long runs of digits from overflowing the stack, and look-behinds keep the search linear.
BASE_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]++\.[0-9]", _is_ip_address
    ),
    EntityKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x200-9-]{13}", _is_card_number
    ),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class Sanitiser:
    """Finds protected entities and the terms that disclose them.

    A term occurs with an entity if a document holds both, however far apart. It is masked, throughout every document
    with that entity, if its disclosure reaches ``max_disclosure`` on the evidence of ``min_texts`` different texts.
    One text is enough to catch a surname that the corpus has only beside its owner's address; asking for more spares
    the rare words that stand there by chance. A term's generalisation is its first ``stem_chars`` and an asterisk.
    """

    kinds: Sequence[EntityKind] = BASE_KINDS
    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_chars: int = 3

    def sanitise(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans``, the ``(kind, start, end, replacement)`` of what must go, and the ``sanitised`` text.

        Spans are ordered by start and then by kind, and may overlap. An entity is generalised to its kind, as in
        ``[EMAIL]``. Every row is returned, and equal texts get equal results. A text without entities, such as a null
        or empty one, has no spans and stays as it is. Only texts that may hold an entity are shuffled.
        """
        rows = pack_columns(documents, text=F.make_valid_utf8(column(text)))
        own = F.col("text")
        suspect = F.coalesce(
            reduce(operator.or_, (kind.may_occur(own) for kind in self.kinds)),
            F.lit(False),
        )
        suspects = rows.filter(suspect).withColumn("digest", text_digest(own))
        masked = (
            adaptive_skew_join(
                suspects, self._masks(rows, suspects), ["digest"], "left"
            )
            .withColumn("spans", self._spans(own, F.col("masks")))
            .withColumn(
                "sanitised",
                replace_spans(own, F.col("spans"), lambda span: span["replacement"]),
            )
        )
        untouched = rows.filter(~suspect).select("row", F.array().cast(SPANS_TYPE), own)
        return unpack_columns(
            masked.select("row", "spans", "sanitised").union(untouched),
            "spans",
            "sanitised",
        )

    def _masks(self, rows: DataFrame, suspects: DataFrame) -> DataFrame:
        """For each text that has disclosing terms, a map from them to their replacements."""
        n_documents = rows.count()
        pairs = materialize(
            self._candidate_pairs(
                rows, materialize(self._holders(suspects)), n_documents
            )
        )
        disclosing = materialize(self._disclosing_forms(pairs, n_documents))
        terms = pairs.filter(~F.col("form").endswith(STEM_MARK)).select(
            "digest", "entity", F.col("form").alias("term")
        )
        risky = adaptive_skew_join(
            terms, disclosing.withColumnRenamed("form", "term"), ["entity", "term"]
        )
        stems = disclosing.select(
            "entity", F.col("form").alias("stem"), F.lit(True).alias("stem_discloses")
        )
        judged = adaptive_skew_join(
            risky.withColumn("stem", self._stem(F.col("term"))),
            stems,
            ["entity", "stem"],
            "left",
        )
        may_generalise = (F.count("stem_discloses") == 0) & (
            F.length("term") > self.stem_chars
        )
        return (
            judged.groupBy("digest", "term", "stem")
            .agg(
                F.when(may_generalise, F.col("stem"))
                .otherwise(REDACTION_PLACEHOLDER)
                .alias("replacement")
            )
            .groupBy("digest")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("term", "replacement"))
                ).alias("masks")
            )
        )

    def _holders(self, suspects: DataFrame) -> DataFrame:
        """One row per different text that holds ``entities``, with its number of ``copies``."""
        texts = suspects.groupBy("digest").agg(
            F.count("*").alias("copies"), F.first("text").alias("text")
        )
        # Exploding keeps the filter from searching each text a second time.
        found = texts.withColumn(
            "entities", F.explode(F.array(self._entities(F.col("text"))))
        )
        return found.filter(F.size("entities") > 0)

    def _candidate_pairs(
        self, rows: DataFrame, holders: DataFrame, n_documents: int
    ) -> DataFrame:
        """Each text's pairs of an ``entity`` and a ``form``, a term or its stem, with the documents that hold each.

        A form is left out only if it would not disclose the entity even in as many shared documents as the two could
        have. The forms of a text with many entities are dealt into parts, so that several tasks share its pairs.
        """
        parts = F.least(
            F.ceil(F.size("entities") / ENTITIES_PER_PART),
            F.lit(get_shuffle_partitions(rows.sparkSession)),
        )
        texts = holders.withColumn("parts", parts)
        form = F.explode(self._forms(find_all(F.lower("text"), TERM_PATTERN))).alias(
            "form"
        )
        key = F.xxhash64("form")
        frequencies = (
            rows.select(form)
            .groupBy(key.alias("key"))
            .agg(F.count("*").alias("with_form"))
        )
        held = texts.select("digest", "copies", "parts", form).withColumn("key", key)
        forms = adaptive_skew_join(held, frequencies, ["key"]).withColumn(
            "part", F.pmod("key", "parts")
        )
        entities = self._sightings(texts).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        return (
            adaptive_skew_join(forms.drop("parts"), entities, ["digest", "part"])
            .filter(self._discloses(F.least("with_entity", "with_form"), n_documents))
            .select("digest", "copies", "entity", "with_entity", "form", "with_form")
        )

    def _sightings(self, texts: DataFrame) -> DataFrame:
        """One row per different text and ``entity`` in it, with the number of documents ``with_entity``.

        Entities that occur in exactly the same texts are disclosed by the same terms, so they count as one. That
        keeps a directory of people who appear nowhere else from pairing each of them with each of its terms.
        """
        seen = texts.select(
            "digest", "copies", "parts", F.explode("entities").alias("value")
        )
        values = seen.groupBy("value").agg(
            F.bit_xor(F.xxhash64("digest")).alias("entity"),
            F.sum("copies").alias("with_entity"),
        )
        return (
            adaptive_skew_join(seen, values, ["value"])
            .select("digest", "parts", "entity", "with_entity")
            .distinct()
        )

    def _disclosing_forms(self, pairs: DataFrame, n_documents: int) -> DataFrame:
        """The pairs of an ``entity`` and a ``form`` whose disclosure reaches the threshold."""
        return (
            pairs.groupBy("entity", "with_entity", "form", "with_form")
            .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
            .filter(
                (F.col("texts") >= self.min_texts)
                & self._discloses(F.col("with_both"), n_documents)
            )
            .select("entity", "form")
        )

    def _discloses(self, with_both: Column, n_documents: int) -> Column:
        information = F.log(F.lit(n_documents) / F.col("with_entity"))
        mutual_information = F.log(with_both / F.col("with_form")) + information
        return F.try_divide(mutual_information, information) >= self.max_disclosure

    def _stem(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_chars), F.lit(STEM_MARK))

    def _forms(self, terms: Column) -> Column:
        return let(
            F.array_distinct(terms),
            lambda distinct: F.array_union(distinct, F.transform(distinct, self._stem)),
        )

    def _entities(self, text: Column) -> Column:
        """A hash of each different entity in ``text``."""

        def entity(cut: Callable[[Column, Column], Column], mention: Column) -> Column:
            return F.xxhash64(
                mention["kind"], F.lower(cut(mention["start"], mention["end"]))
            )

        hashes = with_text_slicer(
            text,
            lambda cut: F.transform(self._mentions(text), lambda one: entity(cut, one)),
        )
        return F.array_distinct(hashes)

    def _mentions(self, text: Column) -> Column:
        def of_kind(order: int, kind: EntityKind) -> Column:
            matches = find_match_spans(F.when(kind.may_occur(text), text), kind.pattern)
            valid = F.filter(matches, lambda match: kind.is_valid(match["value"]))
            return F.transform(
                valid,
                lambda match: _build_span(
                    match, order, kind.name, F.lit(f"[{kind.name.upper()}]")
                ),
            )

        return F.concat(
            *(of_kind(order, kind) for order, kind in enumerate(self.kinds))
        )

    def _spans(self, text: Column, masks: Column) -> Column:
        def term_span(match: Column) -> Column:
            return _build_span(
                match,
                len(self.kinds),
                TERM_KIND,
                F.try_element_at(masks, F.lower(match["value"])),
            )

        terms = F.transform(
            find_match_spans(F.when(masks.isNotNull(), text), TERM_PATTERN), term_span
        )
        masked = F.filter(terms, lambda span: span["replacement"].isNotNull())
        ordered = let(
            F.sort_array(F.concat(self._mentions(text), masked)), _drop_covered_terms
        )
        shown = F.transform(
            ordered,
            lambda span: F.struct(span.kind, span.start, span.end, span.replacement),
        )
        return shown.cast(SPANS_TYPE)


def _drop_covered_terms(spans: Column) -> Column:
    """The sorted ``spans`` without the terms that lie inside an entity, and so go with it."""

    def uncovered(reach: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != TERM_KIND) | (span["end"] > reach[i]),
        )

    return let(running(spans["end"], F.greatest), uncovered)


def _build_span(match: Column, order: int, kind: str, replacement: Column) -> Column:
    """A span whose fields sort by start and then by kind."""
    fields = {
        "start": match["start"],
        "order": F.lit(order),
        "kind": F.lit(kind),
        "end": match["end"],
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
