import random
import re
from collections import Counter

from sunledger.llm import queries
from sunledger.llm.quality import QualityThresholds, evaluate_quality
from sunledger.llm.queries_sql import TEXT_METRICS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    words,
    write_corpus,
)
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    physical_plan,
    read_rows,
)


def brute_force(rows):
    def normalize_line(line):
        return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line))).lower()

    doc_lines = [
        (
            row["source"],
            set(map(normalize_line, (row["text"] or "").split("\n"))) - {""},
        )
        for row in rows
    ]
    docs_per_host = Counter(host for host, lines in doc_lines if lines)
    line_counts = Counter((host, line) for host, lines in doc_lines for line in lines)
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count > 20 or (count >= 5 and count > docs_per_host[key[0]] / 10)
    }
    for row in rows:
        lines, all_words = (row["text"] or "").split("\n"), words(row["text"])
        ngrams = [tuple(all_words[pos : pos + 5]) for pos in range(len(all_words) - 4)]
        ngram_counts, nonblank_lines = Counter(ngrams), list(filter(words, lines))
        n_repeated = len(
            {
                pos + offset
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        clean_text = "\n".join(
            line
            for line in lines
            if (row["source"], normalize_line(line)) not in boilerplate
        )
        n_words = len(all_words)
        n_remaining = len(words(clean_text))
        failed = n_words < 10 or 5 * n_repeated > n_words
        metrics = (
            n_words,
            len("".join(all_words)),
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated,
        )
        yield row[
            "doc_id"
        ], *metrics, failed, not failed and n_remaining >= 10 and n_words - n_remaining <= 0.6 * n_words, clean_text


def test_quality_results_match_brute_force(spark, sample_dir):
    rng = random.Random(1)
    rows = read_rows(sample_dir, "documents")
    for row in rows[::2]:
        row[
            "text"
        ] += f"\n{generate_text(25, int(rng.expovariate(0.3)))} {rng.randrange(3000)}"
    columns = "doc_id n_words word_chars n_dup_lines n_repeat_words base_failed kept clean_text".split()
    quality_df = evaluate_quality(table(spark, rows))
    assert_same_rows(quality_df.select(columns), brute_force(rows))
    assert not quality_df.filter("depleted AND NOT base_failed").isEmpty()


def test_metrics_match_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "a # b *\n \n \na # b *",
        generate_text(20_000, 1) * 2,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents(texts + [row["text"] for row in read_rows(sample_dir, "documents")]),
    )
    quality_df = queries.quality_verdicts(spark, data_dir)
    conn = open_duckdb(data_dir)
    assert_matches_sql(
        quality_df.select(conn.sql(TEXT_METRICS_SQL).columns), conn, TEXT_METRICS_SQL
    )
    assert "Python" not in physical_plan(quality_df)


def test_metrics_match_hand_computed_values(spark):
    [row] = evaluate_quality(
        table(spark, documents(["a b c d é #x\na b c d é #x\n\n\nend|"]))
    ).collect()
    assert row[1:8] == (13, 18, 3, 1, 12, True, False)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    notice = "All rights reserved by the makers of this made-up site and by their heirs"
    rows = documents(
        [f"{generate_text(30, n)}\n\n{notice} {2000 + n}" for n in range(3)], source="a"
    )
    rows += [
        {
            "doc_id": 3,
            "text": f"{notice.upper()}, 1999!\n{generate_text(5, 3)}",
            "source": "a",
        }
    ]
    rows += [
        {"doc_id": 4, "text": f"{generate_text(30, 4)}\n\n{notice} 2000", "source": "b"}
    ]
    rows += [
        {
            "doc_id": 5,
            "text": "\n".join([generate_text(30, 5), *["again"] * 4]),
            "source": "a",
        }
    ] * 4
    rows += [
        {"doc_id": n, "text": f"menu\n{generate_text(30, n)}", "source": None}
        for n in (6, 7, 8, None)
    ]
    quality_df = evaluate_quality(
        table(spark, rows), limits=QualityThresholds(max_line_documents=3)
    )
    results = collect_by_id(quality_df)
    assert quality_df.count() == len(rows)
    assert (results[0].clean_text, results[0].n_removed_words, results[0].kept) == (
        f"{generate_text(30, 0)}\n",
        15,
        True,
    )
    assert (results[3].clean_text, results[3].base_failed, results[3].kept) == (
        generate_text(5, 3),
        False,
        False,
    )
    assert [(results[n].clean_text, results[n].kept) for n in (4, 5)] == [
        (rows[n]["text"], True) for n in (4, 5)
    ]
    assert [results[n].clean_text for n in (6, None)] == [
        generate_text(30, 6),
        generate_text(30, None),
    ]


def test_boilerplate_threshold_depends_on_host_size(spark):
    texts = [
        f"{generate_text(20, i)}\n{'home' if i < 10 else generate_text(6, -i)}"
        for i in range(80)
    ]
    rows = [
        row | {"source": "small" if row["doc_id"] < 5 else "large"}
        for row in documents(texts)
    ]
    modified_df = evaluate_quality(table(spark, rows)).filter("n_removed_lines > 0")
    assert sorted(collect_by_id(modified_df)) == [0, 1, 2, 3, 4]
