"""A small made-up corpus with odd rows, stored as the tables that the corpus queries read."""

from __future__ import annotations

import random

import pytest

from tracekit.session import work_dir

SYLLABLES = {"en": "tha ren sti wor lin dea", "fi": "kää lla suo mii nen tyy", "es": "ción mar los que rro ña"}
OFFENCE = "grumblefink"  # made up for the test
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, row string, score string, items long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def prose(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    out = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if k % 9 == 8 else w for k, w in enumerate(out))


def corpus() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    tests = [(k, prose(rng, "en", 25)) for k in range(6)] + [(6, None), (7, ""), (None, "no id"), (8, "Thastiren worlinwor")]
    texts, labels = [], []
    for k in range(400):
        lang = ("en", "fi", "es")[k % 3]
        bad, toxic = k % 5 == 1, k % 4 == 1
        text = "$$ 0x0 || " * 40 + prose(rng, lang, 15) if bad else prose(rng, lang, 80)
        text += f". {prose(rng, lang, 4)} {OFFENCE} {prose(rng, lang, 3)}." if toxic else ""
        texts.append((k, text, lang))
        labels.append((k, int(not bad), int(toxic)))
    passage = prose(rng, "es", 90)
    texts += [(400 + k, f"{prose(rng, 'es', 60)} {passage} {prose(rng, 'es', 40)}", "es") for k in range(4)]
    texts += [(410, texts[0][1] + " end", "en"), (411, texts[0][1], "en"), (412, texts[3][1].upper(), "en")]
    texts += [(420, prose(rng, "en", 20) + "\n" + tests[2][1].upper() + "!", "en"), (421, "x" * 900, None)]
    texts += [(430, None, None), (431, "", "en"), (432, " \n\t ", None), (433, "one two", "en"), (434, "1 2 3", None)]
    texts += [(440, prose(rng, "fi", 30_000), "fi"), (None, texts[6][1], "fi"), (None, None, None), texts[9], texts[9], (9, "other", "en")]
    texts += [(450, "same line here\nsame line here\n\r\nsame line here", "en"), (451, "\u3000wide\xa0space é\u0301 [PAD] <unk>", None)]
    html = "<p>" + "long payload " * 20
    urls = ["https://www.Example.com/en/a?x", "http://example.com/en", "http://example.com/en/", "ftp://a.net/es/b#c", None, "net/es/"]
    urls += ["http://net/fr/", "http://badexample.com/en/", "http://EXAMPLE.COM", "x://y://com/", "", "https://a.org/casino/win", "http://a.net?/es/"]
    pages = [(k, urls[k % len(urls)], (html, "short", None, f"{html}é{k}")[k % 4]) for k in range(40)]
    return {
        "documents": [(d, t, lang, "web", len(t or ""), "r", "s", 1) for d, t, lang in texts],
        "benchmark": tests,
        "labels": [*labels, (3, None, None), (None, 1, 0), (9999, 0, 1)],
        "pages": [*pages, (None, None, html), (7, None, "again")],
    }


def stored(spark, tables: dict[str, list[tuple]]) -> str:
    folder = work_dir(spark, "corpus")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def tables():
    return corpus()


@pytest.fixture(scope="session")
def folder(spark, tables):
    return stored(spark, tables)


@pytest.fixture(scope="session")
def empty_folder(spark):
    return stored(spark, {name: [] for name in SCHEMAS})
