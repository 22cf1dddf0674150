"""WARC archives, page texts, the toxicity chain and the pipeline, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.html_extraction import extract_main_text, main_text
from starloom.llm.toxicity import fit_chain, telling_words, word_counts
from starloom.llm.warc import format_record, gzip_member, read_archive, read_archives, sha1_base32, write_archives

DATE = "2024-01-01T00:00:00Z"


def _records(count: int) -> list[bytes]:
    return [format_record(f"urn:page:{i}", f"http://a/{i}", b"<p>page %d</p>" % i * 50, DATE) for i in range(count)]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_record(packed):
    # Deliberately corrupted archives, made up for the test.
    parts = [gzip_member(record) if packed else record for record in _records(5)]
    broken = parts[1][:-100] + b"????" + parts[1][-96:]
    data = parts[0] + broken + parts[2] + b"junk" + parts[3] + parts[4][:-20]
    entries = list(read_archive(data))
    assert [entry.record_id for entry in entries if not entry.error] == ["urn:page:0", "urn:page:2", "urn:page:3"]
    gaps = [(entry.offset, entry.length) for entry in entries if entry.error]
    start = len(parts[0]) + len(broken) + len(parts[2])
    assert gaps == [(len(parts[0]), len(broken)), (start, 4), (start + 4 + len(parts[3]), len(parts[4]) - 20)]
    assert sum(entry.length for entry in entries) == len(data)


def test_damage_in_a_member_of_many_records_leaves_the_others():
    # Deliberately corrupted archives, made up for the test.  Random payloads cannot be compressed away.
    dice = random.Random(1)
    records = [format_record(f"urn:page:{i}", f"http://a/{i}", dice.randbytes(30_000), DATE) for i in range(8)]
    whole, after = gzip.compress(b"".join(records)), gzip_member(format_record("urn:page:after", "http://b", b"x", DATE))
    ids = lambda data: [entry.record_id.split(":")[-1] if not entry.error else None for entry in read_archive(data)]
    assert ids(whole + after) == [*"01234567", "after"]
    broken = records[3][:-100] + b"????" + records[3][-96:]
    assert ids(gzip.compress(b"".join([*records[:3], broken, *records[4:]])) + after) == [*"012", None, *"4567", "after"]
    half = len(whole) // 2 + 1000
    assert ids(whole[:half]) == [*"0123", None]
    assert ids(whole[:half] + after) == [*"0123", None, "after"]
    wrong_checksum = whole[:-8] + bytes(4) + whole[-4:]
    assert ids(wrong_checksum + after) == [*"01234567", None, "after"]


def test_digests_are_checked_by_the_algorithm_they_name():
    payload = b"<p>page</p>"
    record = format_record("urn:page:1", "http://a", payload, DATE)
    written = f"sha1:{sha1_base32(payload)}".encode()
    sha1, sha256 = hashlib.sha1, hashlib.sha256
    labelled = lambda data: [
        f"sha1:{sha1(data).hexdigest()}", f"SHA-256:{sha256(data).hexdigest()}", f"md5:{hashlib.md5(data).hexdigest()}",
        f"sha256:{base64.b32encode(sha256(data).digest()).decode()}",
    ]
    for digest in [*labelled(payload), "blake3:abc", "sha1:???", "no label"]:
        (entry,) = read_archive(record.replace(written, digest.encode()))
        assert entry.error is None and entry.payload == payload and entry.payload_digest == digest.removeprefix("sha1:")
    for digest in labelled(b"another page"):
        assert [entry.error for entry in read_archive(record.replace(written, digest.encode()))] == ["payload digest differs"]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nb\r\n" + payload + b"\r\n0\r\n\r\n"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: {written.decode()}\r\n"
    (entry,) = read_archive(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    assert entry.error is None


def test_members_end_with_a_zero_byte_and_large_ones_too():
    for data in (b"", b"a", bytes(17 << 20)):
        member = gzip_member(data)
        assert member[-1] == 0 and gzip.decompress(member) == data


def test_archives_give_back_every_page(spark, scratch):
    pages = [(1, "http://a", "x"), (2, None, None), (3, "http://b\n", "x"), (4, "http://c", "ünï\r\n\r\nWARC/1.1\r\n"), (5, "d", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, f"{scratch}/warc", table["page_id"], table["url"], table["html"])
    found = {row.record_id: row for row in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == 5
    for page_id, _, html in pages:
        row, payload = found[f"urn:page:{page_id}"], (html or "").encode()
        first = {3: 1, 5: 2}.get(page_id)
        assert row.error is None and row.payload_bytes == len(payload) and row.payload_digest == sha1_base32(payload)
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert row.payload == (None if first else payload)
    write_archives(table.limit(0), f"{scratch}/none", table["page_id"], table["url"], table["html"])
    assert read_archives(spark, f"{scratch}/none").isEmpty()


ARTICLE = ["A title &amp; more", "Short.", *(f"Sentence {i} of a paragraph with quite some words in it." for i in range(5))]


@pytest.mark.parametrize("container", ["<article>%s</article>", "<div class='post'>%s</div>", "<main><section>%s</section></main>"])
def test_clutter_around_an_article_goes(container):
    body = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text.replace(' of ', ' <b>of</b>\n ')}" for text in ARTICLE[1:])
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var a='<p>no</p>';</script></head><body><header>Site name</header>"
        "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        "<div class='ad'>Buy this very good thing now, it is cheap and long enough to look like a text.</div>"
        + container % body
        + "<aside>Read also</aside><form><label>Name</label><input><button>Send</button></form>"
        "<section id='comments'><article class='comment'><p>A reader's long opinion about all of this, with many words.</p></article>"
        "</section><footer>&copy; Somebody</footer></body></html>"
    )
    assert main_text(page) == "\n".join(text.replace("&amp;", "&") for text in ARTICLE)


PARAGRAPHS = [f"Paragraph {i} of a made-up report. " + "It has some more words. " * 7 + "End." for i in range(20)]


@pytest.mark.parametrize("container", ["<article>%s</article>", "<div>%s</div>", "%s"])
@pytest.mark.parametrize("inside", ["<iframe src='/video'></iframe>", "<aside>Read also this</aside>", "<div class='ad'>Buy!</div>"])
def test_a_long_paragraph_and_clutter_inside_cost_no_text(container, inside):
    texts = [*PARAGRAPHS[:3], "A very long paragraph. " * 400 + "End.", *PARAGRAPHS[3:]]
    blocks = [f"<p>{text}</p>" for text in texts]
    for wrapped in (blocks, [f"<div>{block}</div>" for block in blocks]):
        page = container % "".join([*wrapped[:10], inside, *wrapped[10:]])
        assert main_text(f"<body><nav><a href='/'>Home</a></nav>{page}</body>") == "\n".join(texts)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<body class='single has-sidebar'>%s</body>", "<body><form action='/'>%s</form></body>", "<main class='no-comments'>%s</main>",
        "<head><title>T</title><body><form><div class='right-sidebar'><div>%s</div></div></form></body>",
        "<article class='widget'>%s</article>",
    ],
)
def test_wrappers_named_like_clutter_keep_the_text(wrapper):
    # Made-up readers' comments that are longer than the text.
    comments = "".join(f"<article class='comment'><p>{text}</p></article>" for text in PARAGRAPHS[5:])
    text = "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:5])
    page = wrapper % f"<nav><a href='/'>Home</a></nav>{text}<div id='comments'>{comments}</div><footer>Somebody</footer>"
    assert main_text(page) == "\n".join(PARAGRAPHS[:5])


@pytest.mark.parametrize("teasers_first", [True, False])
def test_text_in_a_plain_element_wins_over_teasers_in_articles(teasers_first):
    teaser = "<article><h3><a href='/%d'>Another story</a></h3><p>What it is about, in a few words.</p><a href='/%d'>More</a></article>"
    parts = ["".join(teaser % (i, i) for i in range(8)), "<div>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS) + "</div>"]
    assert main_text("<body>" + "".join(parts if teasers_first else parts[::-1])) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "page,expected",
    [
        ("<article><header class='entry-header'><h1>Title</h1><p>By Ann</p></header>%s</article>", "Title\nBy Ann\n%s"),
        ("<article>%s<section class='related-work'><h2>Others</h2><p>" + PARAGRAPHS[9] + "</p></section></article>", "%s\nOthers\n" + PARAGRAPHS[9]),
        ("<article>%s<pre><span class='token comment'># Adds one.</span> x + 1</pre></article>", "%s\n# Adds one. x + 1"),
        ("<div><header><h1>Title</h1></header>%s</div>", "Title\n%s"),
        ("<article>%s<section class='related'><p>" + PARAGRAPHS[9] + "</p></section></article>", "%s\n" + PARAGRAPHS[9]),
        ("<article>%s<section class='related'><ul><li><a href='/1'>More</a><li><a href='/2'>News</a></ul></section></article>", "%s"),
        ("<article>%s<div class='newsletter'><p>" + PARAGRAPHS[9] + "</p></div></article>", "%s"),
        ("<div>%s</div><div><p><a href='/1'>One</a> or <a href='/2'>two</a></p></div>", "%s"),
    ],
)
def test_the_ratio_of_text_to_tags_decides_in_doubt(page, expected):
    text = "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:4])
    found = main_text(f"<body><header><h1>Site name</h1></header><nav><a href='/'>Home</a></nav>{page % text}</body>")
    assert found == expected % "\n".join(PARAGRAPHS[:4])


@pytest.mark.parametrize("part", ["<p ", "<div>", "<b>x", "<p>x<b>", "</i>", "<!-- ", "<a <!-- ", "<![", "&#", "<"])
def test_malformed_pages_take_no_time(part):
    began = time.process_time()
    main_text("<article><p>text</p>" + part * (60_000 // len(part)))
    main_text("<div>" * 10_000 + "</i>" * 10_000 + part * 1000 + ">")
    assert time.process_time() - began < 2


def test_odd_pages_have_a_defined_text(spark):
    pages = [None, "", "   ", "plain text", "<p>one<br>two", "<!-- <p>no</p> --><p>a&nbsp;&lt;b&gt;</p>", "<nav>only a menu</nav>", "<p" * 5000]
    table = spark.createDataFrame([(page,) for page in pages], "html string")
    found = [row.text for row in table.select(extract_main_text("html").alias("text")).collect()]
    assert found[:7] == ["", "", "", "plain text", "one two", "a <b>", ""] and found[7] is not None


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents; a harmless made-up word stands for an insult."""
    dice = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(400):
        words = dice.choices(vocabulary, k=dice.randint(30, 200))
        if toxic := i % 8 == 0:
            words[dice.randrange(len(words))] = dice.choice(["zorgblat", "zorgish"])
        docs.append((i, " ".join(words), "extra"))
        if i % 4 != 1 and i < 300:
            labels.append((i, int(len(words) > 100), int(toxic)))
    passage = " ".join(vocabulary[:40])
    docs += [(1000, docs[1][1], ""), (1001, docs[2][1] + " end", ""), (1002, passage, ""), (1003, None, None), (None, "no id", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, p_toxic string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_the_chain_finds_held_out_toxic_texts(spark, corpus):
    docs, labels = spark.read.parquet(f"{corpus}/documents.parquet"), spark.read.parquet(f"{corpus}/labels.parquet")
    scored = fit_chain(docs, labels, ["quality", "toxic"]).predict(docs).where("doc_id between 300 and 399").collect()
    assert len(scored) == 100
    assert all((row.p_toxic >= 0.3) == (row.doc_id % 8 == 0) for row in scored)
    with pytest.raises(ValueError, match="labels"):
        fit_chain(docs, labels.limit(0), ["toxic"])


def test_held_out_texts_have_no_part_in_the_choice_of_words(spark):
    rows = [(["odd", "all"], 0, 1.0), (["all"], 0, 0.0), (["even", "all"], 1, 1.0), (["all"], 1, 0.0), ([], 1, 0.0)]
    counts = word_counts(spark.createDataFrame(rows, "_words array<string>, _fold int, bad double"), ["bad"])
    assert telling_words(counts.where("_fold = 0"), ["bad"], 9) == ["odd"]
    assert telling_words(counts.where("_fold = 1"), ["bad"], 9) == ["even"]
    assert telling_words(counts.where("_fold = 2"), ["bad"], 9) == []


@pytest.mark.parametrize("label", [0, 1])
def test_one_labelled_text_is_what_all_are_taken_for(spark, label):
    docs = spark.createDataFrame([(1, "some words"), (2, "others"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label, label)], "doc_id long, quality int, toxic int")
    scored = fit_chain(docs, labels, ["quality", "toxic"]).predict(docs).collect()
    assert [(row.p_quality, row.p_toxic) for row in scored] == [(label, label)] * 3


def test_a_chain_is_fitted_in_a_session_that_observed_a_query(spark):
    docs = spark.createDataFrame([(i, f"text {i % 2}") for i in range(12)], "doc_id long, text string")
    seen = Observation()
    docs.observe(seen, F.count(F.lit(1)).alias("texts")).collect()
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))
    assert seen.get["texts"] == fit_chain(docs, labels, ["quality", "toxic"]).predict(docs).count()


def test_the_pipeline_drops_what_its_stages_find(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "p_toxic"]
        left.append({row.doc_id for row in docs.select("doc_id").collect()})
    toxic = {i for i in range(400) if i % 8 == 0}
    assert left[0] == {*range(400), 1000, 1001, 1002, 1003, None} - toxic
    assert left[0] - left[1] == {1000} and left[1] - left[2] == {1001} and left[2] - left[3] == {1002}
    packed = corpus_pipeline.run(spark, corpus)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == left[3]
    assert packed.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens")).distinct().count() == len(left[3])
