"""Row-wise text operators against plain Python, on small made-up texts with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starmart.llm import pages, personal_data, pieces, secrets, token_counts

ODD = [None, "", " ", "\n\t", "\u0000", "é😀", "▁", "a" * 200_000, "7" * 50_000]


def texts(spark, values):
    """With a column that has the name of a result, and each row twice."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(values)] * 2, "id int, text string, spans string")


def mixed(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(n)]


# Credentials and personal data below are made up for the tests.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I)
SECRET_PARTS = ["password", "Token", "api_key", ":", "=", "  ", '"', "a", "abc123", "AKIA", "AB12CD34", "0123456789ab", "é", "\n", "ghp_"]


def plain_secrets(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_match_regular_expressions(spark):
    values = ODD + mixed(SECRET_PARTS, 1500, 1) + ["-----BEGIN RSA PRIVATE KEY-----"]
    rows = texts(spark, values).select("id", secrets.secret_spans(F.col("text")).alias("found")).collect()
    assert len(rows) == 2 * len(values)
    for row in rows:
        got = [(s.kind, s.start, s.end) for s in row.found if s.kind in secrets.BASE_KINDS]
        assert got == plain_secrets(values[row.id] or "")
    assert [s.kind for s in rows[-1].found] == ["private_key"]


PERSONAL_PARTS = ["a", "b.c", "@", "x-y", ".", "1", "255", "999", "4111 1111 1111 1111", "-", " ", "+", "+49 ", "(0)", "é", "😀", "_", "%"]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_personal(text):
    spans = lambda kind, pattern, ok: [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if ok(re.sub("[^0-9]", "", m[0]), m[0])]
    return (
        spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True)
        + spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: max(map(int, m.split("."))) <= 255)
        + spans("card", r"[0-9]([ -]?[0-9])+", lambda d, m: 13 <= len(d) <= 19 and luhn(d))
        + spans("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15)
    )


def test_personal_data_matches_regular_expressions(spark):
    values = ODD + mixed(PERSONAL_PARTS, 1500, 2) + ["a@b.example " * 700]
    for row in texts(spark, values).select("id", personal_data.personal_spans(F.col("text")).alias("found")).collect():
        got = [(s.kind, s.start, s.end) for s in row.found if s.kind in personal_data.BASE_KINDS]
        text = values[row.id] or ""
        # The plain patterns take quadratic time on the long runs of one character, which hold nothing.
        assert got == (plain_personal(text) if len(set(text)) > 1 else [])


@pytest.mark.parametrize("text,hidden", [
    ("write to kim@mail.example, now", "write to [EMAIL], now"),
    ("account DE89 3704 0044 0532 0130 00.", "account [IBAN]."),
    ("DE88 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"),
    ("BE68 5390 0754 7034 BIC GKCCBEBB", "[IBAN] BIC GKCCBEBB"),
    ("AT61 1904 3002 3457 3201 BIC", "[IBAN] BIC"),
    ("ES91 2100 0418 4502 0005 1332 2024", "[IBAN] 2024"),
    ("NO9386011117947 and FR14 2004 1010 0505 0001 3M02 606 PARIS", "[IBAN] and [IBAN] PARIS"),
    ("my SSN is 123-45-6789", "my SSN is [SSN]"),
    ("part 123-45-6789", "part 123-45-6789"),
    ("", ""),
    (None, None),
])
def test_redaction_needs_a_checksum_or_nearby_words(spark, text, hidden):
    docs = spark.createDataFrame([(1, text)], "id int, text string")
    assert [tuple(r) for r in personal_data.redact(docs).collect()] == [(1, hidden)]


@pytest.fixture(scope="module")
def processor():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_pieces_equal_the_library(spark, processor):
    values = ODD + mixed(["a", " ", "▁", "é", "\n", "\u0000", "😀", "the", "lo ", "</s>", "<0x0A>", "Ａ", "1"], 1500, 3)
    encoded = texts(spark, values).select("id", pieces.encode(F.col("text")).alias("ids"))
    for row in encoded.select("*", pieces.decode(F.col("ids")).alias("decoded")).collect():
        ids = processor.encode(values[row.id] or "", add_eos=True)
        assert (row.ids, row.decoded) == (ids, processor.decode(ids))


def test_decoding_costs_little_more_than_the_library(processor):
    text = "The quick brown fox jumps over the lazy dog, twice a day. " * 50
    ids = [None, [], *[processor.encode(text)] * 400]
    expected = [processor.decode(x or []) for x in ids]

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    for kind in (pa.int32(), pa.int64()):
        arrays = pa.array([[1], *ids], pa.list_(kind))[1:]
        assert pieces.decode_arrays(processor, arrays).to_pylist() == expected
        assert seconds(lambda: pieces.decode_arrays(processor, arrays)) < 2 * seconds(lambda: [processor.decode(x or []) for x in ids])


def test_length_histogram_answers_every_limit(spark):
    lengths = [int(x) for x in np.random.default_rng(4).integers(0, 5000, 400)] + [7] * 50 + [20_000, None]
    histogram = token_counts.length_histogram(spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).cache()
    known = [x for x in lengths if x is not None]
    for row in histogram.collect():
        longer = [x for x in known if x > row.n_tokens]
        assert (row.docs, row.longer_docs, row.longer_tokens) == (known.count(row.n_tokens), len(longer), sum(longer))
        assert row.tokens_within == sum(min(x, row.n_tokens) for x in known)
    assert token_counts.truncated_total(histogram, 1234) == sum(min(x, 1234) for x in known)
    assert token_counts.length_quantile(histogram, 0.5) == sorted(known)[(len(known) + 1) // 2 - 1]
    empty = token_counts.length_histogram(spark.createDataFrame([], "n_tokens long"))
    assert (empty.count(), token_counts.truncated_total(empty, 5), token_counts.length_quantile(empty, 0.5)) == (0, 0, None)


LONG = ("word " * 120).strip()


@pytest.mark.parametrize("html,text", [
    (None, ""),
    ("", ""),
    ("<p>", ""),
    ("just text", "just text"),
    ("<article><h1>A  &amp;\n b</h1><p><b>one<br>two<p>three</article><footer>x</footer>", "A & b\none two\nthree"),
    ("<nav><a>menu</a></nav><main><p>Body</p><form>mail<input></form><div class='comments'><p>reader</p></div></main>", "Body"),
    ("<script>var a='</p><p>no</p>';</script><div id=sidebar>no</div><div class='ad-box'>no</div><div>" + "yes " * 40 + "</div>", ("yes " * 40).strip()),
    ("<header>no</header><article>short</article><aside>" + "no " * 99 + "</aside>", "short"),
    ("<article>brief</article>" + f"<article>{LONG}</article>" * 9, "\n".join(["brief"] + [LONG] * 9)),
    (f"<div><a>x</a></div><div><h2>A headline</h2>{f'<p>{LONG}</p>' * 12}<p>The end.</p><p>By Kim</p></div><div><a>y</a></div>",
     "\n".join(["A headline"] + [LONG] * 12 + ["The end.", "By Kim"])),
    (f"<h1>Top</h1><div>{f'<p>{LONG}' * 12}</div>", "\n".join(["Top"] + [LONG] * 12)),
    (f"<div><div>Short</div><div>{LONG}</div></div>", f"Short\n{LONG}"),
    ("<html><head><title>no</title><body><p>Body</p></body></html>", "Body"),
    ("<head><meta charset=utf-8><title>no</title><p>Body</p>", "Body"),
    ("<head><title>no</title>Bare text", "Bare text"),
    ("<article><p class='notice'>Old<p>Body <b>one</b><p>Two</article>", "Body one\nTwo"),
    ("<article><ul><li class=ad>no<li>yes<ul><li>inner</ul><li>last</ul><dl><dt class=promo>no<dd>yes</dl></article>", "yes\ninner\nlast\nyes"),
    ("<article>Body<div class='reader-comments'>no</div><p id=siteNotice>no</p><div class=with-sidebar>yes</div></article>", "Body\nyes"),
    (f"<div class='site-header'>no</div><div id=main-menu>no</div><p>{LONG}</p><div class='page-footer'>no</div>", LONG),
    # An article of links and a reader's reply go; a tip marked as an article doesn't take the place of the real text.
    (f"<article><h1>Top</h1><p>{LONG}</article>" + "<article><h2><a href=x>Other news</a></h2></article>" * 4, f"Top\n{LONG}"),
    (f"<article><p>{LONG}</p><article>A reply</article></article>", LONG),
    (f"<div><article>Tip</article>{'<p>x</p>' * 4}</div><div>{f'<p>{LONG}</p>' * 3}</div>", "\n".join(["Tip", *"xxxx", *[LONG] * 3])),
])
def test_main_text(spark, html, text):
    rows = spark.createDataFrame([(html,)], "html string").select(pages.extract_text(F.col("html"))).collect()
    assert rows[0][0] == text


def test_long_and_repeated_pages(spark):
    html = "<article>" + "<p>some text" * 50_000 + "</article>"
    rows = spark.createDataFrame([(html,), (html,), ("<p>" * 5000 + "end",)], "html string").select(pages.extract_text(F.col("html"))).collect()
    assert [r[0] for r in rows] == ["\n".join(["some text"] * 50_000)] * 2 + ["end"]
