"""Tests for quality rules against a brute-force reference and hand-computed cases. The inline texts are synthetic."""

import re
from collections import Counter, defaultdict

from routeloom.llm.line_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_documents,
)
from routeloom.llm.queries import rule_verdicts
from tests.comparison import records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_documents,
    generate_text,
    read_rows,
    words,
    write_documents,
)


def normalised(line):
    return re.sub("[0-9]+", "0", "".join(words(line)).lower())


def get_lines_with_words(text):
    return [line for line in (text or "").split("\n") if words(line)]


def brute_force(rows, thresholds=QualityThresholds()):
    texts_by_host = defaultdict(set)
    for row in rows:
        texts_by_host[row["source"]].add(
            tuple(map(normalised, get_lines_with_words(row["text"])))
        )
    doc_frequency = Counter(
        (host, line)
        for host, texts in texts_by_host.items()
        for text in texts
        for line in set(text)
    )
    for row in rows:
        tokens, lines, host = (
            words(row["text"]),
            get_lines_with_words(row["text"]),
            row["source"],
        )
        ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        removed_lines = [
            line
            for line in lines
            if doc_frequency[host, normalised(line)] > thresholds.line_documents
        ]
        num_removed_words = len(words(" ".join(removed_lines)))
        failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
        depleted = num_removed_words > 0 and len(tokens) - num_removed_words < max(
            10, len(tokens) / 4
        )
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(tokens),
            "word_chars": sum(map(len, tokens)),
            "n_symbols": sum(
                character in "#*$%&|<>" for character in row["text"] or ""
            ),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": failed,
            "n_removed_words": num_removed_words,
            "depleted": depleted,
            "kept": not failed and not depleted,
            "n_removed_lines": len(removed_lines),
        }


def test_rule_verdicts_match_brute_force(spark, medium_dir, tmp_path):
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "a b\n\n \na b\na b\r\nA b",
        "a b c d e x a b c d e f y b c d e f",
    ]
    rows = read_rows(medium_dir) + make_documents(
        EDGE_CASE_TEXTS + repetitive_texts + ["la " * 50_000], source=None, first=10_000
    )
    actual = collect_by_id(rule_verdicts(spark, write_documents(tmp_path, rows)))
    assert actual == {row["doc_id"]: row for row in brute_force(rows)}
    assert any(row["n_removed_lines"] for row in actual.values())


def test_word_count_and_repetition_threshold_boundaries(spark):
    repeated_prefix = "a b c d e a b c d e "
    texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        repeated_prefix + generate_text(3, 40),
        repeated_prefix + generate_text(4, 39),
    ]
    result_df = evaluate_documents(make_documents_df(spark, make_documents(texts)))
    assert values(result_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_removes_boilerplate_only_from_hosts_above_threshold(spark):
    def make_page(doc_id, source, body_words=40):
        footer = (
            f"Page {doc_id}  of OUR site"
            if doc_id % 2
            else f"page {doc_id} of our site\r"
        )
        return document(
            doc_id,
            f"{footer}\n{generate_text(doc_id, body_words)}\n\n{footer.upper()}",
            source,
        )

    shop_pages = [make_page(doc_id, "shop") for doc_id in range(4)] + [
        make_page(4, "shop", body_words=9)
    ]
    blog_pages = [make_page(doc_id, None) for doc_id in range(10, 14)]
    duplicates = make_documents([generate_text(99)] * 30, "shop", first=100)
    docs_df = make_documents_df(
        spark,
        shop_pages
        + blog_pages
        + duplicates
        + [blog_pages[0], document(None, generate_text(7)), document(50, None)],
    )
    cleaned_df = clean_documents(docs_df)

    assert cleaned_df.columns == docs_df.columns
    expected = (
        [document(n, generate_text(n) + "\n", "shop") for n in range(4)]
        + blog_pages
        + duplicates
        + [document(None, generate_text(7))]
    )
    assert values(cleaned_df) == values(make_documents_df(spark, expected))
    assert evaluate_documents(docs_df).count() == docs_df.count()


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    footers = (
        ["All rights reserved."] * 36
        + ["Seen five times"] * 5
        + ["Seen four times"] * 4
    )
    pages = [f"{generate_text(n, 12)}\n{footer}" for n, footer in enumerate(footers)]
    mostly_boilerplate_pages = [
        f"{generate_text(9_000, 60)}\n{generate_text(n, 3)}"
        for n in range(8_000, 8_030)
    ]
    clean_pages = [generate_text(n, 12) for n in range(100, 6_000)]
    cleaned_df = clean_documents(
        make_documents_df(
            spark, make_documents(pages + mostly_boilerplate_pages + clean_pages)
        )
    )
    expected = [generate_text(n, 12) for n in range(41)] + pages[41:] + clean_pages
    assert Counter(
        row["text"] for row in records(cleaned_df.select("text"))
    ) == Counter(expected)


def test_empty_input_returns_no_documents(spark):
    assert records(clean_documents(make_documents_df(spark, []))) == []
