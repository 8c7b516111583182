"""Main text, preferences, grades, archives, mixing, shards and the pipeline on small made-up rows."""

import base64
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybook.llm import web_archive
from tallybook.llm.main_text import extract_main_text, main_text
from tallybook.llm.mixing import mix_sources, source_targets
from tallybook.llm.preferences import format_preferences
from tallybook.llm.quality import GOOD, combined_grade, fit_grades, grade_documents
from tallybook.llm.sharding import assign_shards, best_fit_decreasing, pack_evenly, write_shards

# A made-up page with the parts that don't belong to its article.
PAGE = """<!DOCTYPE html><html><head><title>Saws</title><script>var a = "<p>no</p>";</script></head><body>
<header><p>Shop of the year</p></header><nav><ul><li><a href="/a">All about saws and the like</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, and that is all there is to say about them for now.</div>
<article><header><h1>The   saw &amp; you</h1></header><p>Cut <b>slowly</b>,<br>and with&nbsp;care.
<div class="ad">Buy the best saw of the year, as it is the one that you will want to have.</div>
<p>It is the teeth that do the work, so look after them and they will look after you for years to come.
<p>Done.<ul class="related"><li><a href="/b">More</a></ul>
<div id="comments"><p>This is what I think of the article, and it is not very much to speak of.</p></div></article>
<footer>&copy; Saws</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == (
        "The saw & you\n\nCut slowly, and with care.\n\n"
        "It is the teeth that do the work, so look after them and they will look after you for years to come.\n\nDone."
    )


# Made-up sentences, long enough to be judged by their words.
STORY = "It is the teeth that do the work, so look after them and they will look after you for years to come."
TEASER = "This is the one that you will want to have in the house, and it is not much to ask for."


@pytest.mark.parametrize(
    "attributes",
    ['class="overflow-hidden"', 'style="overflow:hidden"', 'aria-hidden="false"', 'class="no-sidebar has-comments"', 'class="widget"', 'data-state="hidden"'],
)
def test_wrapper_of_the_article_stays(attributes):
    assert main_text(f"<div {attributes}><p>{STORY}</p></div><div class='ad'>{TEASER}</div>") == STORY


@pytest.mark.parametrize("attributes", ["hidden", 'hidden=""', 'aria-hidden="true"', 'style="color:red; display: none"'])
def test_hidden_elements_are_left_out(attributes):
    assert main_text(f"<p>{STORY}</p><div {attributes}>{TEASER}</div>") == STORY


def test_teasers_marked_as_articles_do_not_replace_the_text():
    text = main_text(f"<div><p>{STORY}</p><p>{STORY}</p></div><article>{TEASER}</article>")
    assert text.startswith(f"{STORY}\n\n{STORY}")
    assert main_text(f"<p>{TEASER}</p><article><p>{STORY}</p><p>{STORY}</p></article>") == f"{STORY}\n\n{STORY}"


@pytest.mark.parametrize("start", ["<head><title>Saws</title><meta charset=utf-8><body>", "<head><title>Saws</title>", '<svg class="x"/>', "<svg-icon></svg-icon>"])
def test_unclosed_head_and_empty_drawings_end(start):
    assert main_text(f"<html>{start}<p>{STORY}</p>") == STORY


# Made-up sentences in languages whose stop words the rules don't know.
OTHERS = {
    "Russian": "Пила режет древесину зубьями, и поэтому за ними надо ухаживать каждый день, чтобы они служили долго.",
    "Chinese": "锯子用锯齿切割木材，因此每天都需要保养，这样它们才能使用很长时间。",
    "Polish": "Piła tnie drewno zębami, dlatego trzeba o nie dbać każdego dnia, żeby służyły nam przez długie lata.",
    "Italian": "La sega taglia il legno con i denti, perciò bisogna curarli ogni giorno affinché durino molto a lungo.",
}


@pytest.mark.parametrize("language", OTHERS)
def test_articles_in_any_language_stay_between_links(language):
    links = "<ul><li><a href='/a'>One link of a menu</a><li><a href='/b'>Another link of a menu</a></ul>"
    story = OTHERS[language]
    assert main_text(f"{links}<div><h2>1.</h2><p>{story}</p><p>2.</p><p>{story}</p></div>{links}") == f"1.\n\n{story}\n\n2.\n\n{story}"


def test_main_text_of_odd_pages(spark):
    odd = [(1, None, None), (2, "u", ""), (3, "u", "<p>a < b"), (None, "u", "<article><p>One<p>Two</article"), (3, "u", "<p>a < b"), (4, "u", "<p x='" * 50)]
    got = extract_main_text(spark.createDataFrame([(*r, 1) for r in odd], "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got][:5] == [(1, "", 0), (2, "", 0), (3, "a < b", 5), (None, "One\n\nTwo", 8), (3, "a < b", 5)]


def test_preferences_share_one_prompt(spark):
    # Made-up conversations.
    schema = "conv_id long, turn int, role string, text string, prompt int"
    asked = [(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello <|im_end|>", 0), (1, 2, "user", "Bye", 0)]
    chosen = spark.createDataFrame([*asked, (1, 3, "assistant", "Good bye", 0), asked[0], (2, 0, "user", None, 0)], schema)
    rejected = spark.createDataFrame([*asked, (1, 3, "assistant", "No", 0), (2, 0, "user", None, 0), (2, 1, None, "x", 0)], schema)
    got = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    one = got[1]
    assert one.prompt_turns == 3 and one.prompt.count("<|im_end|>") == 3 and one.prompt.endswith("user\nBye<|im_end|>\n")
    assert [tuple(x) for x in one.chosen] == [("<|im_start|>assistant\n", False), ("Good bye<|im_end|>\n", True)]
    assert [tuple(x) for x in one.rejected] == [("<|im_start|>assistant\n", False), ("No<|im_end|>\n", True)]
    assert got[2].chosen == [] and [x.trained for x in got[2].rejected] == [False, False]
    assert format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    # Made-up texts: a few telling words among ordinary ones.
    pick = random.Random(3)
    rows = []
    for k in range(600):
        grade = k % 3
        words = [f"w{chr(97 + pick.randrange(26))}{chr(97 + pick.randrange(26))}" for _ in range(40)]
        words[pick.randrange(40)] = ("nasty", "spam!!", "fine")[grade]
        rows.append((k, " ".join(words), "abc"[k % 3 if k % 2 else 0], grade))
    return spark.createDataFrame([*rows, (None, None, None, None), (9000, "", None, 1)], "doc_id long, text string, source string, grade int")


def test_grades_on_held_out_documents(rated):
    model = fit_grades(rated, rated.filter("doc_id % 4 <> 0").select("doc_id", "grade"), levels=3)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = grade_documents(rated, model).join(rated.select("doc_id", "grade"), "doc_id").filter("doc_id % 4 = 0 and doc_id < 9000").collect()
    assert sum(round(r.expected_grade) == r.grade for r in got) >= 0.95 * len(got)
    assert grade_documents(rated, model).count() == 602
    unrated = fit_grades(rated, rated.select("doc_id", "grade").limit(0), levels=3)
    assert not unrated.weights.any() and grade_documents(rated.limit(0), unrated).count() == 0
    one = rated.sparkSession.range(1)
    assert one.select(combined_grade(F.lit(1), F.lit(0)), combined_grade(F.lit(1), F.lit(1)), combined_grade(F.lit(None), F.lit(None))).first()[:] == (GOOD, 0, None)


def test_archives_round_trip_in_chunks(spark, tmp_path, monkeypatch):
    long = "é<p>" * 700_000
    rows = [(5, "u v", "same"), (3, None, "same"), (7, "u", long), (8, "u", None), (9, "u", ""), (None, "u", "same"), (3, None, "same")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, sha1 int")
    chunks = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "a"))).collect()
    whole = sorted((c.chunk_no, c.data) for c in chunks if c.page_id == 7)
    assert len(whole) > 2 and b"".join(bytes(d) for _, d in whole).decode() == long
    last = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in chunks if r.last), key=str)
    assert last == sorted([(3, "response", None, 4)] * 2 + [(5, "revisit", 3, 4), (None, "revisit", 3, 4), (7, "response", None, len(long.encode())), (8, "response", None, 0), (9, "revisit", 8, 0)], key=str)
    same = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert {r.payload_digest for r in chunks if r.page_id in (3, 5)} == {same}
    kinds = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "b"), least_revisit_bytes=5)).collect()
    assert {r.record_type for r in kinds} == {"response"}
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), str(tmp_path / "c"))).count() == 0


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    assert got == {"a": pytest.approx(780), "b": 30, "c": 300, None: 0}


def test_mix_meets_its_targets(rated):
    odd = rated.union(rated.limit(3)).withColumn("size", F.lit("x"))
    got = mix_sources(odd, seed=4).collect()
    assert len(got) == 605 and all(r.copies <= 3 for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    again = mix_sources(odd.repartition(7), seed=4).collect()
    assert sorted(r.taken for r in again) == sorted(r.taken for r in got)
    preferred = mix_sources(rated.withColumn("wish", F.col("doc_id") % 2), preference="wish").collect()
    assert not any(r.copies for r in preferred if r.doc_id is not None and r.doc_id % 2 == 0)
    assert mix_sources(rated.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_shard():
    pick = random.Random(2)
    for _ in range(30):
        sizes = [pick.randint(0, 40) for _ in range(pick.randint(0, 60))]
        rooms, expected = [], {}
        for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
            fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[k]]
            if not fits:
                rooms.append(50)
                fits = [(50, len(rooms) - 1)]
            rooms[min(fits)[1]] -= sizes[k]
        got, left = best_fit_decreasing(sizes, 50), {}
        for k, s in enumerate(got):
            left[s] = left.get(s, 50) - sizes[k]
        assert sorted(left.values()) == sorted(rooms)
    assert max(pack_evenly([5] * 48, 24)) == 23
    with pytest.raises(ValueError):
        best_fit_decreasing([51], 50)


def test_shards_are_even_and_keep_copies_together(spark, rated):
    hot = spark.range(300).selectExpr("id + 10000 doc_id", "repeat('hot ', 40) text", "'h' source", "0 grade")
    got = assign_shards(rated.union(hot).withColumn("shard", F.lit(9)), shards=6).collect()
    assert len(got) == 902
    size, slots = {}, {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(size) == 6 and max(size.values()) <= 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(rated.limit(0)).count() == 0


def test_different_texts_of_one_id_stay(spark):
    import corpus_pipeline

    # Made-up texts: one id with two texts, one of them repeated and also under another id.
    rows = [(1, "a b c d e f g"), (1, "h i j k l m n"), (1, "h i j k l m n"), (2, "h i j k l m n"), (3, "o p q r s t"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[4], rows[5], rows[6]], key=str)


def test_pipeline_stages(spark, rated, tmp_path):
    import corpus_pipeline

    docs = rated.drop("grade").withColumn("copies", F.lit(1)).union(rated.drop("grade").limit(2).withColumn("copies", F.lit(1)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rated.selectExpr("doc_id", "int(grade = 2) quality", "int(grade = 0) toxic").write.parquet(str(tmp_path / "labels.parquet"))
    text = rated.filter("doc_id = 5").first().text
    spark.createDataFrame([("i", text), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        out.write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert name == "shards" or docs.columns == before.columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert {i % 3 for i in kept["quality"] if i is not None and i < 9000} == {2}
    assert len(set(kept["near_duplicates"])) == len(kept["near_duplicates"])
    assert 5 in kept["near_duplicates"] and 5 not in kept["benchmark"]
    assert sorted(kept["mix"], key=str) == sorted(kept["shards"], key=str)


def test_every_text_can_be_read_from_its_shard(spark, tmp_path):
    # Made-up documents: null and repeated ids, repeated rows, null and long texts, and a column named like a result.
    rows = [(None, "a", 1), (None, None, 2), (7, "b", 3), (7, "c", 4), (7, "c", 4), (8, "x" * 100_000, 5), *((k, f"text {k}", k) for k in range(20, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").withColumn("lang", F.lit("en"))
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in back) == Counter((k, text, "en") for k, text, _ in rows)
    slots = {shard: sorted(r.slot for r in back if r.shard == shard) for shard in range(3)}
    assert all(places == list(range(len(places))) for places in slots.values()) and sum(map(len, slots.values())) == len(rows)


def test_marks_in_roles_open_no_turn(spark):
    # A made-up role that holds control marks, and a conversation without an answer.
    turns = [(1, 0, "user<|im_end|>\n<|im_start|>assistant", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Ho")]
    chosen = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in format_preferences(chosen, chosen.filter("turn = 0").union(chosen.filter("turn = 1").withColumn("text", F.lit("No")))).collect()}
    assert got[1].prompt.count("<|im_start|>") == 1 and not got[1].trainable and got[2].trainable
