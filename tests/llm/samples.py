"""Small made-up documents, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["ba", "ko", "ré", "tim", "su", "lo"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def texts() -> list[str | None]:
    draw = random.Random(3)
    base = [sentence(draw, n) for n in (3, 40, 80, 200, 400)]
    shared = sentence(draw, 30)
    near = base[3].split()
    near[100] = "changed"
    return [*base, base[1], base[1].replace(" ", "\n"), " ".join(near), f"{base[2]} {shared}", f"{shared} {base[0]}",
            None, "", " \t\n", "Word", "word", "a b c d e", "日本語 テキスト 🙂", "x" * 3000, "  two  spaces\r\n\r\n" * 5,
            "don't I'LL 123 4567!!", sentence(draw, 20_000), base[4], base[4]]


def documents(spark, rows: list[str | None] | None = None):
    """The texts as a table that also has columns named like those of results; one row has no id."""
    rows = texts() if rows is None else rows
    data = [(k * 3, t, None if k % 5 == 0 else "en", "made-up", None, "x", 0.0) for k, t in enumerate(rows)]
    if rows:
        data.append((None, "a text without an id", None, None, None, None, None))
    return spark.createDataFrame(data, SCHEMA)


def by_id(rows) -> dict:
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found
