"""Small document tables with odd rows, made up for the tests."""

ODD_TEXTS = [
    "A plain sentence, with words.",
    "",
    None,
    " \n\t ",
    "Zwei  Wörter\n\n  und  Zeilen ",
    "x",
    "it's <|endoftext|> </turn> \\ 42 %%",
    "word " * 5000,
    "A plain sentence, with words.",
    "naïve café — 日本語 text 🙂 é",
    None,
]


def odd_documents(spark, texts=None):
    """Documents with null, empty, repeated and very long texts, and columns that operators also use."""
    rows = [(i * 7 - 7, text, "en", None if i % 3 == 0 else f"s{i % 2}", i, i) for i, text in enumerate(texts or ODD_TEXTS)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, part int, size int")
