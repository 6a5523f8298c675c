import re
from collections import Counter

from tests.llm.samples import ODD_TEXTS, odd_documents
from vendorscope.llm.quality import clean_lines, document_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """The measures of a text, counted one by one."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(runs)
    covered = {i + step for i, run in enumerate(runs) if counts[run] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_measures_match_a_direct_count(spark):
    texts = [
        *ODD_TEXTS,
        "a b c a b c a b c d e f g h",
        "one two three four one two three five two three four",
        "same line\nother\nsame line\n \nsame line",
        " ".join(str(i % 40) for i in range(300)),
        " ".join(str(i * i % 97) for i in range(200)),
    ]
    rows = clean_lines(odd_documents(spark, texts)).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        row = by_id[i * 7 - 7]
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == measured(text), text


PROSE = "\n".join(" ".join(f"word{i * 9 + k}" for k in range(9)) + "." for i in range(12))


def test_failed_lines_go_and_heavy_losses_reject(spark):
    noise = " ".join(f"w{i}%%%" for i in range(200))
    menu = " | ".join(f"item{i}" for i in range(80))
    shouting = " ".join(f"BUY{i}!!" for i in range(80))
    texts = [PROSE, PROSE + "\nHome\nAll rights reserved.", PROSE + "\n" + noise, menu, shouting]
    rows = {r.doc_id: r for r in clean_lines(odd_documents(spark, texts)).collect()}
    assert [rows[i * 7 - 7].kept for i in range(5)] == [True, True, False, False, False]
    assert rows[-7].clean_text == rows[0].clean_text == PROSE


def test_sentences_about_the_topics_of_notices_stay(spark):
    prose = [  # made up for the test
        "The baker lets the cookies cool before they are packed.",
        "Cookies need butter.",
        "Copyright law protects authors.",
        "The court found that copyright ends after seventy years.",
        "She learned JavaScript before she wrote her first server.",
        "Users log in to the server with a key.",
        "Clients subscribe to a topic and wait for messages.",
        "They showed the new design in Paris.",
        "The museum keeps a catalog in print.",
        "of the cookies, which then go back to the oven for ten minutes",
    ]
    notices = [
        "All rights reserved.",
        "Copyright (c) 2019 Example Press.",
        "This work is licensed under the GNU General Public License, version 3.",
        "We use cookies to improve your visit.",
        "By staying on this page you accept the use of cookies.",
        "You need to enable JavaScript to run this app.",
        "Click here to read more.",
        "You must be logged in to comment.",
        "Sign up for our weekly newsletter.",
        "Home Products Prices Sign in Newsletter Contact us",
    ]
    texts = ["\n".join([PROSE, *prose, *notices]), "\n".join(prose * 2)]
    rows = {r.doc_id: r for r in clean_lines(odd_documents(spark, texts)).collect()}
    assert rows[-7].clean_text.split("\n") == [*PROSE.split("\n"), *prose]
    assert rows[0].clean_text.split("\n") == prose * 2


def test_empty_table(spark):
    assert clean_lines(odd_documents(spark).limit(0)).count() == 0


def test_verdicts_agree_with_labels(spark, sf001):
    verdicts = document_quality(spark, sf001).where("not base_failed")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    counts = {(r.quality, r.kept): r["count"] for r in verdicts.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.05 * counts[0, False]
