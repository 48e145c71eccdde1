"""Documents made up for the tests: odd rows beside plain ones, with a column name that an operator might use itself."""

import random

SCHEMA = "doc_id long, text string, source string, part string"


def prose(seed: int, n_words: int) -> str:
    """Words that nobody ever wrote, in lines of ten."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, n_words, 10))


def documents(spark):
    long = prose(1, 400)
    rows = [
        (1, long, "web", "x"),
        (2, long.replace(" ", "  ", 3), "web", None),  # the same words
        (3, long.rsplit(" ", 5)[0], "web", "x"),  # a near copy
        (4, prose(2, 300), "books", "x"),
        (4, prose(2, 300), "books", "x"),  # a repeated row
        (5, None, "books", None),
        (6, "", None, "x"),
        (7, " \n\t ", None, "x"),
        (8, "Two words", "web", "x"),
        (9, "TWO words", "news", "x"),
        (None, prose(3, 80), "news", "x"),
        (10, prose(4, 20_000), "news", "x"),
        (11, "Über 'quotes' don't <|endoftext|> end\n\n 日本 x", "web", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)
