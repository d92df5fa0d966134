"""Line template detection and deduplication, checked against examples and a Python reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from reviewlake.llm import queries
from reviewlake.llm.line_templates import (
    TemplateRule,
    dedup_lines,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    documents,
    generate_words,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    def parse_line(line):
        tokens = tuple(re.findall(r"[^ \t\r]+", line))
        is_variable_field = re.compile(r"(?=.*([0-9@]|://))[!-~]+").fullmatch
        masked = tuple("<*>" if is_variable_field(token) else token for token in tokens)
        has_words = any(map(str.isalpha, "".join(masked)))
        return (len(tokens), masked[:2]), masked if has_words else tokens

    def get_passage_key(line):
        _, pattern = parse_line(line)
        return (
            pattern
            if len(pattern) - pattern.count("<*>") > 50
            else tuple(re.findall(r"[^ \t\r]+", line))
        )

    texts_by_pattern = defaultdict(set)
    texts_by_passage = defaultdict(set)
    for _, text in rows:
        for line in text.split("\n"):
            texts_by_pattern[parse_line(line)].add(text)
            if len(tokens := get_passage_key(line)) > 50:
                texts_by_passage[tokens].add(text)
    token_counts = Counter()
    for (leaf, pattern), texts in texts_by_pattern.items():
        token_counts.update(
            {(leaf, *indexed_token): len(texts) for indexed_token in enumerate(pattern)}
        )

    template_by_pattern = {}
    texts_by_template = defaultdict(set)
    for (leaf, pattern), texts in texts_by_pattern.items():
        frequencies = [
            token_counts[leaf, *indexed_token] for indexed_token in enumerate(pattern)
        ]
        min_fixed_tokens = min(len(pattern), max(4, math.ceil(len(pattern) / 2)))
        if pattern and (threshold := sorted(frequencies)[-min_fixed_tokens]) >= 5:
            template = tuple(
                token if n >= threshold else "<*>"
                for token, n in zip(pattern, frequencies)
            )
            template_by_pattern[leaf, pattern] = template
            texts_by_template[template] |= texts

    result = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained = [
            line
            for line in lines
            if len(texts_by_template[template_by_pattern.get(parse_line(line))]) < 5
        ]
        retained = [
            line
            for line in retained
            if len(texts_by_passage[get_passage_key(line)]) < 2
        ]
        result.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return result


def make_page(page_id: int) -> list[str]:
    """Return the lines of a synthetic page. Lines 0, 2 and 5 are boilerplate."""
    author = NAMES[page_id]
    recipient = NAMES[-page_id]
    return [
        f"Posted by {author} on 2024-01-0{page_id} in reply to {recipient}",
        f"{author} has something of their own to say.",
        " " * page_id
        + f"{page_id}7 comments,\twrite to {author}@example.com"
        + "\r" * (page_id % 2),
        "",
        f"{page_id} 12.5 {page_id}00",
        "Accept cookies",
        f"It is {author}",
        f"第{page_id}章",
    ]


def pages() -> list[tuple]:
    return [(page_id, "\n".join(make_page(page_id))) for page_id in range(6)]


def expected_trimmed_page(page_id: int) -> str:
    return "\n".join(
        line for i, line in enumerate(make_page(page_id)) if i not in (0, 2, 5)
    )


def test_variable_fields_become_wildcards(spark):
    expected = ["Posted by <*> on <*> in reply to <*>", "<*> comments, write to <*>"]
    expected += ["Accept cookies"]
    templates = find_recurring_templates(documents(spark, pages()))
    assert_same_rows(templates, [(template, 6) for template in expected])


def test_removes_only_lines_repeated_across_distinct_texts(spark, as_if_large):
    unchanged_rows = [
        *make_edge_case_rows(),
        *[(30 + i, "Copied whole\nnine times") for i in range(9)],
    ]
    unchanged_rows += [(40, "Refrain\n" * 20)]
    unchanged_rows += [(50 + i, f"Only four times\n{NAMES[i]}") for i in range(4)]
    long_doc = (None, "Accept cookies\nstays\n" * 20_000)
    docs = with_conflicting_columns(
        documents(spark, [*pages(), pages()[0], long_doc, *unchanged_rows])
    )

    expected = [
        (page_id, expected_trimmed_page(page_id), 8, 3) for page_id in (0, *range(6))
    ]
    expected += [(None, "stays\n" * 20_000, 40_001, 20_000)]
    expected += [
        (i, text, text.count("\n") + 1 if text else 0, 0) for i, text in unchanged_rows
    ]
    assert_same_rows(dedup_lines(docs), expected)


def test_keep_first_preserves_first_text_and_drops_emptied_documents(spark):
    unchanged_rows = [(7, None), (8, ""), (9, pages()[0][1])]
    docs = with_conflicting_columns(
        documents(spark, [*pages(), (None, "Accept cookies\n"), *unchanged_rows])
    )
    expected = [
        pages()[0],
        *[(page_id, expected_trimmed_page(page_id)) for page_id in range(1, 6)],
        *unchanged_rows,
    ]
    result = drop_template_lines(docs, TemplateRule(keep_first=True))
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, with_conflicting_columns(documents(spark, expected)))


def test_deduplicates_long_lines_shared_by_two_or_more_distinct_texts(spark):
    rng = random.Random(2)
    word_counts = (51, 60, 70, 50, 80, 90, 60)
    (
        shared_twice,
        dated,
        frequent,
        short,
        duplicate_doc,
        repeated_in_doc,
        shared_prefix,
    ) = (" ".join(generate_words(rng, word_count)) for word_count in word_counts)
    totals = [
        " ".join(["Totals", *map(str, range(start, start + 60))]) for start in (0, 1)
    ]
    removed_lines = [
        shared_twice,
        f" {shared_twice}\r",
        f"{dated} 2023",
        f"{dated} 2024",
        *[frequent] * 5,
        *[totals[0]] * 2,
    ]
    retained_lines = [
        *[short] * 4,
        f"{repeated_in_doc}\n{repeated_in_doc}",
        f"{shared_prefix} one",
        f"{shared_prefix} two",
        totals[1],
    ]
    titles = generate_words(rng, len(removed_lines + retained_lines))
    rows = [
        (i, f"{titles[i]}\n{line}")
        for i, line in enumerate(removed_lines + retained_lines)
    ]
    rows += [(30, duplicate_doc), (31, duplicate_doc)]
    docs = documents(spark, rows)

    expected = [(i, titles[i] if i < len(removed_lines) else text) for i, text in rows]
    assert_same_rows(dedup_lines(docs).select("doc_id", "text"), expected)
    expected_templates = [
        (shared_twice, 2),
        (f"{dated} <*>", 2),
        (frequent, 5),
        (totals[0], 2),
    ]
    assert_same_rows(find_recurring_templates(docs), expected_templates)
    expected = [rows[i] if i in (0, 2, 4, 9) else (i, text) for i, text in expected]
    assert_same_rows(drop_template_lines(docs, TemplateRule(keep_first=True)), expected)


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_same_rows(result, compute_expected_rows(read_sample_rows(sample_dir)))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
