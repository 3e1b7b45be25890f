"""Pieces, languages, quality rules, token counts, preferences, fingerprints and URL rules on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from genoframe.llm.fingerprints import compare_versions, differing
from genoframe.llm.language import codes_of, count_pieces, identify_languages, learn
from genoframe.llm.pieces import digest_encodings, encode_documents
from genoframe.llm.preferences import format_preferences, preference_records
from genoframe.llm.quality import judge_quality
from genoframe.llm.token_counts import count_section_tokens, load_encoding, tokens_between
from genoframe.llm.toxicity import score_toxicity
from genoframe.llm.url_filters import filter_rule, judge_urls, phrase_rule, read_rules, site_rule

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
# Made-up text that mixes scripts, marks and white space.
SCRAPS = ["a", "the", " ", "  ", ".", "...", "\n", "é", "ß", "12", "日", "🙂", "\x00", "▁", "(", "’", "\t", "ing", "ह", "ि", "</s>", "\r", "#"]


def odd_texts(n, seed=1):
    rnd = random.Random(seed)
    return [None, "", " ", "x" * 5000, "ab " * 3000] + ["".join(rnd.choices(SCRAPS, k=rnd.randint(1, 50))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@needs_vocabularies
def test_pieces_match_the_library(spark):
    path, texts = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), odd_texts(600)
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in encode_documents(table(spark, texts), path).collect():
        # The sign that stands for a space in pieces decodes to a space.
        assert (r.ids, r.decoded) == (lib.encode(texts[r.doc_id] or ""), (texts[r.doc_id] or "").replace("▁", " "))
    for r in digest_encodings(table(spark, texts), path).collect():
        ids = lib.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


@needs_vocabularies
def test_section_tokens_add_up(spark):
    path, texts = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), odd_texts(200)
    encoding, _ = load_encoding(path)
    for rule in ("first", "share"):
        total, lines = Counter(), Counter()
        for r in count_section_tokens(table(spark, texts), path, rule=rule).collect():
            total[r.doc_id] += r.n_tokens
            lines[r.doc_id] += 1
        for i, t in enumerate(texts):
            assert abs(total[i] - len(encoding.encode_ordinary(t or ""))) < 1e-6
            assert lines[i] == (t or "").count("\n") + 1


def test_a_token_across_a_boundary_goes_by_the_rule():
    ends, bounds = np.array([2, 6, 8]), np.array([[0, 3], [3, 8]])
    assert tokens_between(ends, bounds, "first").tolist() == [2, 1]
    assert tokens_between(ends, bounds, "share").tolist() == [1.25, 1.75]


def test_cross_parsing_takes_the_longest_pieces():
    reference, text = "abracadabra alakazam", "cadabra zam abrakadabra xyz"
    ref = learn({"x": [reference]}, 1000)
    pieces, at = 1, 0
    for i in range(1, len(text) + 1):
        if text[at:i] not in reference:
            pieces, at = pieces + 1, i - 1 if text[i - 1] in reference else i
    assert count_pieces([codes_of(text, ref.letters)], ref)[0, 0] == pieces


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ein", "ach", "ung"]}
    make = lambda k: " ".join("".join(rnd.choices(syllables[k], k=3)) for _ in range(60))
    rows = [(i, make(k), k if i < 80 else None, "x") for i in range(120) for k in ["aa" if i % 2 else "bb"]]
    rows += [(200, None, None, "x"), (201, "12 --", "aa", "x"), (202, "", None, "x"), (203, "🙂 🙂🎉", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 60).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") and 0 < got[i].score <= 1 for i in range(60, 120))
    assert [got[i].lang_pred for i in (200, 201, 202, 203)] == ["und"] * 4
    assert identify_languages(docs, F.lit(False)).where("lang_pred != 'und'").count() == 0


def expected_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, seen, repeated_lines = Counter(runs), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    covered = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_quality_counts_and_verdicts(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choices(["sun", "rain", "wind", "snow", "cloud", "storm", "hail", "fog"], k=30)) + f" n{i} " * 2 + " ".join(f"w{rnd.randrange(500)}" for _ in range(60)) for i in range(300)]
    junk = [" ".join(f"w{rnd.randrange(500)}|" + rnd.choice("#$%") for _ in range(90)) for _ in range(40)]
    texts = good + junk + odd_texts(100) + ["a b c\na b c\n\n \na b c"]
    docs = table(spark, texts).withColumn("score", F.lit("clash"))
    trusted = docs.where("doc_id < 200").select("doc_id")
    got = {r.doc_id: r for r in judge_quality(docs, trusted, threshold=-0.1).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(t), t
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert all(got[i].kept for i in range(300) if not got[i].base_failed)
    assert not any(got[i].kept for i in range(300, 340))
    assert judge_quality(docs, trusted.limit(0)).where("score != 0").count() == 0


def test_a_language_with_few_trusted_documents_is_kept(spark):
    rnd = random.Random(8)
    make = lambda start, n: " ".join(f"{start}{rnd.randrange(n)}" for _ in range(80))
    # Made-up languages; every tenth text is junk, in either of them.
    rows = [(i, make("junk", 40) if i % 10 == 0 else make(k, 300), k) for i, k in enumerate("aab" * 270)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id % 10 != 0 and (lang = 'a' or doc_id < 100)").select("doc_id")
    got = {r.doc_id: r for r in judge_quality(docs, trusted, lang="lang").collect()}
    assert all(r.kept == (i % 10 != 0) for i, r in got.items() if not r.base_failed)


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello"), (1, "chosen", 1, "assistant", "Hello"),
        (1, "rejected", 0, "user", "Hi"), (1, "rejected", 1, "assistant", "No"), (1, "rejected", 2, "user", None),
        (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (3, "chosen", 0, "assistant", ""),
    ]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()}
    one = got[1]
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n"
    assert one.chosen == "<|im_start|>assistant\nHello<|im_end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["Hello<|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["No<|im_end|>"]
    assert (got[2].n_prompt_turns, got[2].chosen, got[2].rejected) == (1, "", "")
    assert (got[3].prompt, got[3].rejected) == ("", "")


def test_differing_digests_are_counted(spark):
    rnd = random.Random(6)
    rows = []
    for i, (shared, own, other) in enumerate([(0, 0, 0), (5, 0, 0), (5, 1, 0), (0, 1, 1), (30, 20, 10), (0, 400, 500), (9, 3000, 1)] * 6):
        digests = [rnd.getrandbits(64) - (1 << 63) for _ in range(shared + own + other)]
        rows.append((i, 0, digests[: shared + own], digests[:shared] + digests[shared + own :], own + other))
    pairs = spark.createDataFrame(rows, "row long, pair int, a array<long>, b array<long>, n int")
    got = {r.row: r.differing for r in differing(pairs).collect()}
    assert got == {r[0]: r[4] for r in rows if r[4]}


def test_fingerprints_of_versions(spark):
    texts = ["".join(f"line {i} {k}\n" for k in range(20)) for i in range(30)] + odd_texts(20)
    texts.append("One line. With 3.5 sentences... Or so! 日本。語？ Is it? Yes.  No")
    texts += [texts[0], "A sentence. " * 20000, " ".join(f"Sentence {i}." for i in range(50000))]
    others = [(t or "")[: len(t or "") * 3 // 4] + (texts[i - 1] or "")[:200] for i, t in enumerate(texts)]
    versions = spark.createDataFrame(list(zip(range(len(texts)), texts, others, others)), "doc_id long, text string, edited string, row string")
    got = {r.doc_id: r for r in compare_versions(versions.repartition(3), fingerprints=("text", "edited")).collect()}
    for i, (t, new) in enumerate(zip(texts, others)):
        a, b = [{x for x in re.split(r"\n|(?<=[.!?]) |(?<=[。！？]) ?", v or "") if x} for v in (t, new)]
        assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9
    assert got[0].text_fingerprint == got[texts.index(texts[0], 1)].text_fingerprint != got[1].text_fingerprint
    assert len({r.text_fingerprint for r in got.values()}) > 50
    assert compare_versions(versions.limit(0)).count() == 0


def test_toxic_texts_are_found_without_clean_labels(spark):
    rnd = random.Random(3)
    # Made-up words; the ones that start with "grr" stand for insults.
    word = lambda toxic: f"grr{rnd.choice('abcdef')}o" if toxic and rnd.random() < 0.1 else "".join(rnd.choices("abcdefghij", k=5))
    rows = [(i, " ".join(word(i % 5 == 0) for _ in range(rnd.randint(60, 200)))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "a clean text " * 9), (1003, "x" * 3_000_000), (1003, "grrao " * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)] + [(7, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, training=F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    unseen = [(r.doc_id % 5 == 0, r.score) for r in got if r.doc_id < 600 and r.doc_id % 3 == 0]
    assert sum((score >= 0.5) == toxic for toxic, score in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score < 0.5 for r in got if r.doc_id in (1000, 1001, 1002))
    assert sorted(r.score >= 0.5 for r in got if r.doc_id == 1003) == [False, True]
    assert score_toxicity(docs, labels.limit(0)).where("score != 0").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_a_language_without_trusted_documents_can_lose_junk(spark):
    rnd = random.Random(9)
    clean = lambda k: " ".join(f"{k}{'abcdefghij'[rnd.randrange(10)]}{'klmnopqrst'[rnd.randrange(10)]}" for _ in range(80))
    # Made-up languages; every tenth text is junk of symbols, with words of its own language.
    junk = lambda k: " ".join(rnd.choice(["###", "$$$|", f"{k}{'abcdefghij'[rnd.randrange(10)]}&&&", "%%"]) + "*" * rnd.randrange(4) for _ in range(80))
    rows = [(i, junk(k) if i % 10 == 0 else clean(k), k) for i, k in enumerate("xxyxz" * 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id % 10 != 0 and lang != 'z'").select("doc_id")
    got = {r.doc_id: r for r in judge_quality(docs, trusted, lang="lang").collect()}
    # In "x" and "y" the same junk is found by its words.
    assert all(r.kept == (i % 10 != 0) for i, r in got.items() if not r.base_failed)


def test_url_rules(spark):
    rules = [site_rule("org", "/", "allow"), site_rule("example.org", "/es/", "block"), site_rule("example.org", "/en/1", "block"), phrase_rule("free bets")]
    cases = {
        "http://a.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "https://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://notorg/": ("notorg", "/", None, "allow"),
        "http://free-bets.com/ES": ("free-bets.com", "/ES", None, "block"),
        "http://free-bets.org/": ("free-bets.org", "/", "org/", "allow"),
        "http://carefree-bets.com/": ("carefree-bets.com", "/", None, "allow"),
        "free_bets": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, "https://example.org/en/123"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("path", F.lit(1))
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: cases[u] for i, u in enumerate(urls)}


def test_filter_list_matches_every_rule_run_on_every_url(spark, tmp_path):
    rnd = random.Random(11)
    # Made-up addresses and rules.
    part = lambda: "".join(rnd.choices("abc12", k=rnd.randint(1, 3)))
    urls = [f"http{rnd.choice(['', 's'])}://{part()}.{part()}.com/{part()}/{part()}{rnd.choice(['', '?', '-x', '/'])}{part()}" for _ in range(400)]
    forms = ["||{0}.com^", "/{0}/{1}", "|https://{0}.*/{1}|", "{0}{1}", "@@||{0}.{1}.com/*{2}", "^{0}^", "*{0}-{1}*", "{0}.com/{1}^"]
    lines = ["! a comment", "", "site.com##.ad", "/x$script"] + [rnd.choice(forms).format(part(), part(), part()) for _ in range(3000)]
    (tmp_path / "rules.txt").write_text("\n".join(lines))
    rules = read_rules(spark, str(tmp_path / "rules.txt"))
    assert len(rules) == 3000
    verdicts = [{r.verdict for r in rules if re.search(r.pattern, u)} for u in urls]
    want = ["allow" if "allow" in v or not v else "block" for v in verdicts]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[i] for i in range(len(urls))] == want and len(set(want)) == 2


def test_filter_rules():
    fits = lambda line, url: bool(re.search(filter_rule(line).pattern, url))
    assert fits("||ads.com^", "http://x.ads.com/a") and fits("||ads.com^", "http://ads.com")
    assert not fits("||ads.com^", "http://badads.com/") and not fits("||ads.com^", "http://ads.community/")
    assert fits("/banner/*/img", "http://x/banner/9/img.png") and not fits("|x", "http://x")
    assert filter_rule("@@||ads.com/ok").verdict == "allow"


def test_preference_records(spark):
    # Made-up chat turns.
    talk = lambda pair, side, *turns: [(pair, side, 2 * i, r, t) for i, (r, t) in enumerate(turns)]
    hi, yes, no = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "yes")
    rows = talk(1, "chosen", hi, yes, hi) * 2 + talk(1, "rejected", hi, no) + talk(2, "chosen", hi, yes) + talk(3, "chosen", yes) + talk(3, "rejected", no)
    rows += talk(4, "chosen", hi, yes) + talk(4, "rejected", hi, ("user", "x")) + talk(5, "chosen", hi, yes) + talk(5, "rejected", hi, no, (None, "x"))
    rows += talk(6, "chosen", hi, yes) + talk(6, "rejected", hi, yes) + talk(7, "Chosen", hi, yes) + talk(7, "rejected", hi, no)
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {r.pair_id: [[tuple(t) for t in side] for side in r[1:]] for r in preference_records(turns).collect()}
    assert got == {1: [[hi], [yes, hi], [no]], 3: [[], [yes], [no]]}
