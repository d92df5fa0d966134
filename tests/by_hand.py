"""Simple, unoptimized Python reference implementations used to verify the library's results."""

from __future__ import annotations

import gzip
import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import regex

from reviewlake.schemas import REVIEW_COLUMNS

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\n]*?))(,|\r?\n|\Z)')


def parse_csv_records(file_name: str, content: bytes) -> Iterator[list[str | None]]:
    """Yield the records of a CSV file, including the header, with null fields as None."""
    text = (gzip.decompress(content) if file_name.endswith(".gz") else content).decode(
        "utf-8-sig"
    )
    position, fields = 0, []
    while position < len(text) or fields:
        match = _FIELD_PATTERN.match(text, position)
        quoted, unquoted, delimiter = match.groups()
        position = match.end()
        if not fields and unquoted == "" and delimiter != ",":
            continue
        value = (unquoted or None) if quoted is None else quoted.replace('""', '"')
        fields.append(None if value in ("NULL", "null") else value)
        if delimiter != ",":
            yield fields
            fields = []


def _parse_review(fields: list[str | None]) -> dict | str:
    """Parse the fields into a review, or return the rejection reason if they are invalid."""
    if len(fields) != 14:
        return "too_few_fields" if len(fields) < 14 else "too_many_fields"
    row = dict(zip(REVIEW_COLUMNS, fields))
    for name in ("id", "points", "price"):
        if row[name] is not None:
            if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", row[name]):
                return f"bad_{name}"
            row[name] = int(Decimal(row[name]).to_integral_value(ROUND_HALF_UP))
            if not -(2**63) <= row[name] < 2**63:
                return f"bad_{name}"
    return row


def load_files(files: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Return valid records with their file name, and rejects as (file name, first field, reason)."""
    valid_rows, rejected_rows = [], []
    for file in files:
        for fields in list(parse_csv_records(file["file_name"], file["file_bytes"]))[
            1:
        ]:
            if isinstance(result := _parse_review(fields), dict):
                valid_rows.append({"file_name": file["file_name"], **result})
            else:
                rejected_rows.append((file["file_name"], fields[0], result))
    return valid_rows, rejected_rows


def tokens(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def sentences(text: str | None) -> list[str]:
    segments = re.split(r"(?<=[.!?])(?=[ \t\r\n])", text or "")
    return [
        segment.strip(" \t\r\n") for segment in segments if segment.strip(" \t\r\n")
    ]


def key_sentence(text: str | None) -> str | None:
    counts = Counter(token for token in tokens(text) if len(token) >= 4)
    return max(
        sentences(text),
        key=lambda s: sum(counts[t] for t in set(tokens(s))),
        default=None,
    )


class Lexicon:
    def __init__(self, rows: list[dict]):
        self.words = {row["term"]: row for row in rows}

    def sentiment(self, text: str | None) -> float | None:
        entries = [self.words.get(token, {}) for token in tokens(text)]
        polarities = [
            entry["polarity"] * (-1 if previous.get("is_negator") else 1)
            for previous, entry in zip([{}, *entries], entries)
            if entry.get("polarity")
        ]
        return None if text is None else sum(polarities) / max(len(polarities), 1)

    def known(self, text: str | None) -> list[list[float]]:
        return [
            self.words[token]["embedding"]
            for token in tokens(text)
            if token in self.words
        ]

    def direction(self, text: str | None) -> np.ndarray | None:
        embedding_sum = np.sum(self.known(text), axis=0)
        return (
            embedding_sum / np.linalg.norm(embedding_sum)
            if np.any(embedding_sum)
            else None
        )


def _is_valid_filter(search_filter: object) -> bool:
    match list(search_filter.items()) if isinstance(search_filter, dict) else None:
        case [("@and", list(clauses))]:
            return all(map(_is_valid_filter, clauses))
        case [(operator, dict(comparison))]:
            match operator, list(comparison.items()):
                case "@eq", [("COUNTRY" | "PROVINCE" | "VARIETY" | "WINERY", str())]:
                    return True
                case "@eq" | "@lte" | "@gte", [("POINTS" | "PRICE", value)]:
                    return type(value) in (int, float)
    return False


def matches_filter(document: dict, search_filter: dict | None) -> bool:
    ((operator, operand),) = (search_filter or {"@and": []}).items()
    if operator == "@and":
        return all(matches_filter(document, clause) for clause in operand)
    ((column, bound),) = operand.items()
    if (value := document[column.lower()]) is None:
        return False
    return {"@eq": value == bound, "@lte": value <= bound, "@gte": value >= bound}[
        operator
    ]


def nulls_last_key(*values: object) -> list:
    return [(value is None, value or type(value)()) for value in values]


class BruteForceSearcher:
    """Rank documents by exhaustively scoring each one against the request."""

    def __init__(self, reviews: list[dict], lexicon: list[dict] = ()):
        self.documents = [row for row in reviews if row["description"] is not None]
        self.lexicon = Lexicon(lexicon)
        self._counts = [Counter(tokens(row["description"])) for row in self.documents]
        self._directions = [
            self.lexicon.direction(row["description"]) for row in self.documents
        ]

    def _ranked(
        self, request: dict, scores: list[float | None]
    ) -> list[tuple[dict, float]]:
        hits = [
            (document, score)
            for document, score in zip(self.documents, scores)
            if score is not None and matches_filter(document, request.get("filter"))
        ]
        return sorted(
            hits,
            key=lambda h: (
                -round(h[1], 6),
                nulls_last_key(h[0]["id"], h[0]["description"]),
            ),
        )

    def by_words(self, request: dict) -> list[tuple[dict, float]]:
        num_docs = len(self.documents)
        avg_doc_length = sum(counts.total() for counts in self._counts) / num_docs
        scores = [None] * num_docs
        for term in set(tokens(request["query"])):
            postings = [i for i, counts in enumerate(self._counts) if term in counts]
            idf = math.log(1 + (num_docs - len(postings) + 0.5) / (len(postings) + 0.5))
            for i in postings:
                tf = self._counts[i][term]
                doc_length = self._counts[i].total()
                term_score = (
                    idf
                    * 2.2
                    * tf
                    / (tf + 1.2 * (0.25 + 0.75 * doc_length / avg_doc_length))
                )
                scores[i] = (scores[i] or 0) + term_score
        return self._ranked(request, scores)

    def by_meaning(self, request: dict) -> list[tuple[dict, float]]:
        if (query_vector := self.lexicon.direction(request["query"])) is None:
            return []
        return self._ranked(
            request,
            [v if v is None else float(v @ query_vector) for v in self._directions],
        )
