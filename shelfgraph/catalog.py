"""The declared graph schema: labels, their properties, and the labels that an edge may connect."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfgraph import labels as L

# Declared field types and the column types that hold them. Any other field type is text.
COLUMN_TYPES = {
    "Double": DoubleType(),
    "Int": IntegerType(),
    "Timestamp": TimestampType(),
}

# A catalog is compiled into column expressions, so it has to stay small.
MAX_ENTRIES = 100_000


class CatalogViolation(ValueError):
    """A write that the graph's catalog does not allow."""


class CatalogEntry(NamedTuple):
    """One declared field of one label. Only ``src`` and ``dst`` have an ``end_label``."""

    kind: str
    label: str
    field_name: str
    field_type: str
    end_label: str | None = None


class ValidationRule(NamedTuple):
    """A problem that one field of an element can have, and the test for it."""

    problem: str
    field_name: str
    is_broken: Column


@dataclass(frozen=True)
class Catalog:
    """A graph schema, as its entries in the order of their declaration."""

    entries: tuple[CatalogEntry, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Catalog:
        """Read a catalog table, which has an ``entry_id`` beside the fields of `Entry`."""
        rows = (
            table.select("entry_id", *CatalogEntry._fields)
            .orderBy("entry_id")
            .take(MAX_ENTRIES + 1)
        )
        if len(rows) > MAX_ENTRIES:
            raise ValueError(f"a catalog may have at most {MAX_ENTRIES} entries")
        return cls(tuple(CatalogEntry(*row[1:]) for row in rows))

    @classmethod
    def from_json_lines(cls, text: str) -> Catalog:
        """The reverse of `to_json_lines`."""
        rows = map(json.loads, text.splitlines())
        return cls(
            tuple(
                CatalogEntry(*(row[name] for name in CatalogEntry._fields))
                for row in rows
            )
        )

    def to_json_lines(self) -> str:
        """The catalog table as line-delimited JSON."""
        return "".join(
            json.dumps({"entry_id": entry_id, **entry._asdict()}) + "\n"
            for entry_id, entry in enumerate(self.entries, start=1)
        )

    def by_label(self, kind: str) -> dict[str, list[CatalogEntry]]:
        """The entries of each declared label of one kind."""
        entries: dict[str, list[CatalogEntry]] = {}
        for entry in self.entries:
            if entry.kind == kind:
                entries.setdefault(entry.label, []).append(entry)
        return entries

    def table_schema(self, kind: str) -> StructType:
        """The columns of the table that holds all labels of one kind.

        A property has one type under all labels: the one it was first declared with.
        """
        types = dict.fromkeys((*L.KEYS[kind], "label"), StringType())
        for entry in self.entries:
            if entry.kind == kind:
                column_type = COLUMN_TYPES.get(entry.field_type, StringType())
                types.setdefault(entry.field_name, column_type)
        return StructType([StructField(name, type_) for name, type_ in types.items()])

    def end_labels(self, end: str) -> dict[str, list[str]]:
        """For each vertex label that is required at ``end``, the edge labels that require it."""
        required: dict[str, list[str]] = {}
        for entry in dict.fromkeys(self.entries):
            if (
                entry.kind == L.EDGE
                and entry.field_name == end
                and entry.end_label is not None
            ):
                required.setdefault(entry.end_label, []).append(entry.label)
        return required

    def allows(self, kind: str, properties: Sequence[str]) -> Column:
        """Whether a row with these property columns keeps to the catalog."""
        verdict = F.lit(False)
        for has_label, rules in self._rules(kind, properties):
            is_broken = reduce(
                operator.or_, (rule.is_broken for rule in rules), F.lit(False)
            )
            verdict = F.when(has_label, ~is_broken).otherwise(verdict)
        return verdict

    def violations(self, kind: str, properties: Sequence[str]) -> Column:
        """The (``problem``, ``field_name``) of each way in which such a row breaks the catalog."""
        found = F.array(
            _check_rule(ValidationRule("undeclared_label", "label", F.lit(True)))
        )
        for has_label, rules in self._rules(kind, properties):
            found = F.when(has_label, F.array(*map(_check_rule, rules))).otherwise(
                found
            )
        return F.array_distinct(F.array_compact(found))

    def _rules(
        self, kind: str, properties: Sequence[str]
    ) -> Iterator[tuple[Column, list[ValidationRule]]]:
        """A test for each set of labels that are declared alike, with the rules that they share."""
        alike: dict[tuple, list[str]] = {}
        for label, entries in self.by_label(kind).items():
            declared = {entry.field_name for entry in entries}
            foreign = tuple(name for name in properties if name not in declared)
            prefixes = tuple(
                (entry.field_name, f"{entry.end_label}:")
                for entry in entries
                if kind == L.EDGE
                and entry.field_name in L.ENDS
                and entry.end_label is not None
            )
            alike.setdefault((foreign, prefixes), []).append(label)
        for (foreign, prefixes), labels in alike.items():
            rules = [
                ValidationRule("undeclared_property", name, F.isnotnull(name))
                for name in foreign
            ]
            for end, prefix in prefixes:
                rules.append(
                    ValidationRule("wrong_end", end, ~F.col(end).startswith(prefix))
                )
            yield F.col("label").isin(labels), rules


def _check_rule(rule: ValidationRule) -> Column:
    described = F.lit(rule.problem).alias("problem"), F.lit(rule.field_name).alias(
        "field_name"
    )
    return F.when(rule.is_broken, F.struct(*described))


def declare_vertex(
    label: str, properties: Mapping[str, str] | None = None
) -> list[CatalogEntry]:
    """The entries of a vertex label whose ``properties`` map names to field types."""
    fields = {"vertex_id": "Text", **(properties or {})}
    return [
        CatalogEntry(L.VERTEX, label, name, field_type)
        for name, field_type in fields.items()
    ]


def declare_edge(
    label: str, src: str, dst: str, properties: Mapping[str, str] | None = None
) -> list[CatalogEntry]:
    """The entries of an edge label that runs from ``src`` vertices to ``dst`` vertices."""
    ends = [
        CatalogEntry(L.EDGE, label, "src", "Text", src),
        CatalogEntry(L.EDGE, label, "dst", "Text", dst),
    ]
    return ends + [
        CatalogEntry(L.EDGE, label, *field) for field in (properties or {}).items()
    ]


# The schema of the product graph.
PRODUCT_CATALOG = Catalog(
    (
        *declare_vertex(
            L.ITEM,
            {
                "price": "Double",
                "title": "Text",
                "im_url": "Text",
                "description": "Text",
                "brand": "Text",
            },
        ),
        *declare_vertex(L.CATEGORY),
        *declare_vertex(L.CUSTOMER, {"customer_name": "Text"}),
        *declare_vertex(
            L.QUESTION,
            {
                "time_text": "Text",
                "posted_at": "Timestamp",
                "answer_type": "Text",
                "answer": "Text",
                "question": "Text",
                "question_type": "Text",
            },
        ),
        *declare_edge(L.ALSO_BOUGHT, L.ITEM, L.ITEM),
        *declare_edge(L.VIEWED_WITH, L.ITEM, L.ITEM),
        *declare_edge(L.PURCHASED_WITH, L.ITEM, L.ITEM),
        *declare_edge(L.BOUGHT_AFTER_VIEWING, L.ITEM, L.ITEM),
        *declare_edge(
            L.REVIEWED,
            L.CUSTOMER,
            L.ITEM,
            {
                "summary": "Text",
                "review_text": "Text",
                "time_text": "Text",
                "reviewed_at": "Timestamp",
                "helpful": "Double",
                "rating": "Double",
            },
        ),
        *declare_edge(L.BELONGS_IN_CATEGORY, L.ITEM, L.CATEGORY),
        *declare_edge(L.HAS_SALES_RANK, L.ITEM, L.CATEGORY, {"sales_rank": "Int"}),
    )
)
