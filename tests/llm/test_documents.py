"""Operators on documents, against brute force and on odd rows."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce.llm import licences, near_duplicates, packing, private_data, quality_rules, queries, toxicity, word_pieces
from workforce.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *texts, source="host", ids=None):
    rows = [(i, x, "en", source, len(x or "")) for i, x in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed, words=80):
    numbers = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in numbers.integers(0, 5000, words))


ODD = ["", None, " \n\t ", "one", "two words", "\n\n\n", "x" * 50_000, "é ß 日本     ok", "<|endoftext|> it's"]


@pytest.fixture(params=["odd", "empty"])
def odd(request, spark):
    """Texts of every odd kind, twice, with columns named like results; or no rows."""
    rows = documents(spark, *ODD, *ODD, ids=[*range(len(ODD))] * 2).union(
        spark.createDataFrame([(None, "no id", None, None, None), (99, "no source " * 60, None, None, None)], COLUMNS))
    rows = rows.withColumns({x: F.lit(1) for x in ("KEPT", "n_words", "component_id", "start", "found", "row", "line")})
    return rows if request.param == "odd" else rows.limit(0)


def test_operators_return_every_odd_row(spark, odd):
    count = odd.count()
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, toxic int")
    chain = toxicity.train_chain(odd, labels, ["toxic"])
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    for result in (near_duplicates.group_near_duplicates(odd), quality_rules.judge_documents(odd),
                   private_data.find_private_data(odd), toxicity.score_documents(odd, chain),
                   word_pieces.encode_documents(odd, model), licences.scan_licences(odd, odd.selectExpr("doc_id licence_id", "text"))):
        assert len(result.collect()) == count, result.columns
    packed = packing.pack_documents(odd, f"{TOKENIZERS}/word_bpe_49k.json").collect()
    assert len({(x.sequence_id, x.offset) for x in packed}) == len(packed) >= count
    for result in (quality_rules.clean_documents(odd), private_data.redact_documents(odd), toxicity.drop_toxic(odd, chain, "toxic")):
        assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        result.collect()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 140)] + [(139, 3), (7, 7)]
    found = {x.node: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 3 for i in (3, 5, *range(100, 140))}}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)  # so that long lists are cut
    texts = []
    for seed in range(6):
        words = prose(seed, 90).split()
        for copy in range(12):
            numbers = np.random.default_rng([seed, copy])
            changed = list(words)
            for at in numbers.integers(0, 90, copy // 2):
                changed[at] = f"new{numbers.integers(1e9)}"
            texts.append(" ".join(changed) if copy % 3 else " ".join(changed).upper())
    sets = [set(zip(w, w[1:], w[2:])) for w in (x.lower().split() for x in texts)]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    found = near_duplicates.group_near_duplicates(documents(spark, *texts), width=3, percent=85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == {
        i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {i + step for i, x in enumerate(windows) if windows.count(x) > 1 for step in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_plain_ones(spark):
    texts = ["a b c a b c", "x\nx \nx\n\n", "é# ü\x0b|\x1c %%", "a a a a", prose(1, 60) + "\n" + prose(1, 60), *[x or "" for x in ODD]]
    found = quality_rules.judge_documents(documents(spark, *texts)).collect()
    assert {x.doc_id: tuple(x[m] for m in quality_rules.MEASURES) for x in found} == dict(enumerate(map(plain_measures, texts)))
    assert all(x.base_failed == (x.n_words < 50 or 100 * x.n_repeat_words > 50 * x.n_words) for x in found)


def test_boilerplate_goes_but_copied_texts_stay(spark):
    menu = "Home  About us Contact Terms"
    texts = [f"{prose(i)}\n{menu.upper() if i % 2 else menu}\n" for i in range(30)]
    mostly_menu = "\n".join([menu] * 3 + [prose(50, 45)])
    copied = [prose(77) + "\n" + prose(78) for _ in range(30)]
    rows = documents(spark, *texts, *copied)
    judged = {x.doc_id: x for x in quality_rules.judge_documents(rows, most_documents=20).collect()}
    assert all(judged[i].removed_lines == [1] and judged[i].kept for i in range(30))
    assert all(judged[i].removed_lines == [] and judged[i].kept for i in range(30, 60))
    cleaned = {x.doc_id: x for x in quality_rules.clean_documents(rows, most_documents=20).collect()}
    assert cleaned[4].text == prose(4) + "\n" and cleaned[4].n_chars == len(cleaned[4].text)
    both = documents(spark, *texts, mostly_menu)
    assert not quality_rules.judge_documents(both, most_documents=20, least_left=0.9).where("doc_id = 30").first().kept


def test_a_much_copied_page_exempts_no_shared_line(spark):
    footer = "All prices include tax"
    pages = [f"{prose(i)}\n{footer}" for i in range(30)]
    copies = [f"{prose(77)}\n{footer}"] * 70 + [f"{prose(77)} changed{i}\n{footer}" for i in range(30)]
    judged = quality_rules.judge_documents(documents(spark, *pages, *copies), most_documents=20).collect()
    assert len(judged) == 130 and all(x.removed_lines == [1] and x.kept for x in judged)


def test_hosts_of_mostly_boilerplate_pages_lose_them(spark):
    rows = documents(spark).limit(0)
    for host in range(5):
        shared = "\n".join(prose([host, line], 20) for line in range(4))
        rows = rows.union(documents(spark, *(f"{shared}\n{prose([host, 9, page], 20)}" for page in range(30)), source=f"host{host}"))
    judged = quality_rules.judge_documents(rows, most_documents=20).collect()
    assert len(judged) == 150 and all(x.removed_lines == [0, 1, 2, 3] and not x.kept for x in judged)


# Made up for the test: none of these belong to anybody.
@pytest.mark.parametrize("text, spans", [
    ("mail jo.d+1@a-b.example.com.", [("email", 5, 27)]),
    ("@x.com a@b a@b.c@d.e", [("email", 11, 16)]),
    ("é 10.0.0.255 1.2.3.256 1.2.3.4.5", [("ip", 2, 12), ("ip", 23, 30)]),
    ("4111 1111-1111 1111 and 4111111111111112", [("card", 0, 19)]),
    ("+1 (555) 010-9999, +123", [("phone", 0, 17)]),
    ("9" * 100_000 + "a" * 100_000, []),
])
def test_fixed_patterns(text, spans):
    assert [tuple(x) for x in private_data.fixed_spans(text)] == spans


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    # Made-up addresses, some written so that the pattern for addresses misses them.
    seeds = [f"{prose(i, 5)} write to user{i}@site.example.com {prose(i, 3)}" for i in range(9)]
    found = private_data.find_private_data(documents(spark, *seeds, "please write to user77(at)site.example today",
                                                     "flight number 1234567 leaves")).collect()
    assert [len(x.base) for x in found] == [1] * 9 + [0, 0]
    assert [[tuple(y) for y in x.found] for x in found][9:] == [[("email", 16, 38)], []]
    text = private_data.redact_documents(documents(spark, *seeds)).where("doc_id = 0").first().text
    assert "user0" not in text and "write to [email] " in text


def test_discovered_identifiers_reveal_more(spark):
    # Made-up addresses: only those found after "write to" tell what follows "or ping".
    texts = [f"write to user{i}@site.example" for i in range(60)]
    texts += [f"write to {way} user{i}(at)site.example" for i in range(9) for way in ("", "me or ping")]
    found = private_data.find_private_data(documents(spark, *texts, "so or ping user99(at)site.example")).collect()
    assert all([x.kind for x in row.found] == ["email"] for row in found if row.doc_id >= 60)


def test_rows_without_an_id_of_their_own_stay(spark):
    # Made-up addresses.
    texts = [f"{prose(i)} user{i}@site.example" for i in range(4)]
    rows = documents(spark, *texts, ids=[7, 7, None, None])
    for row in (rows, rows.withColumn("source", F.lit(None).cast("string"))):
        assert sorted(x.text for x in quality_rules.clean_documents(row).collect()) == sorted(texts)
    redacted = private_data.redact_documents(rows).collect()
    assert sorted(x.text for x in redacted) == sorted(f"{prose(i)} [email]" for i in range(4))


def test_toxicity_on_held_out_documents(spark):
    texts = [prose(i) + (" Rotten, fool!" if i % 4 == 0 else "") + (" rude" if i % 8 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, rude int, toxic int")
    chain = toxicity.train_chain(documents(spark, *texts), labels, ["rude", "toxic"])
    scored = toxicity.score_documents(documents(spark, *texts), chain).where("doc_id >= 300").collect()
    assert all((x.p_toxic >= 0.5) == (x.doc_id % 4 == 0) and (x.p_rude >= 0.5) == (x.doc_id % 8 == 0) for x in scored)
    assert [x.earlier.size for x in chain.links] == [0, 1]


def test_packing_restores_every_document(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = [*ODD, *(prose(i, 37 * i) for i in range(1, 30)), "İstanbul ΑΣ. don't É’s Å ½²"]
    wanted = [x.ids + [1] for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    pieces = packing.pack_documents(documents(spark, *texts).repartition(5), path, length=64).collect()
    for i, ids in enumerate(wanted):
        own = sorted((x for x in pieces if x.doc_id == i), key=lambda x: x.start)
        assert np.frombuffer(b"".join(bytes(x.ids) for x in own), dtype="<u4").tolist() == ids
        assert {x.doc_tokens for x in own} == {len(ids)} and sum(x.length for x in own) == len(ids)
    places = sorted((x.sequence_id * 64 + x.offset, x.length) for x in pieces)
    assert [x for x, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()


def test_pieces_are_the_models_own(spark):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = [*ODD, "a  b   c ", "▁x y", "don't stop\r\nthe   \tthing" * 9, prose(3)]
    encoded = word_pieces.encode_documents(documents(spark, *texts), path)
    decoded = {x.doc_id: x for x in word_pieces.decode_documents(encoded, path).collect()}
    model = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert decoded[i].pieces == (None if text is None else model.encode(text))
        assert decoded[i].text == (text and text.replace("▁", " "))


def test_licences_match_whole_texts_only(spark):
    mit = next(x.text for x in licences.known_licences(spark).collect() if x.licence_id == "MIT")
    other = mit.replace("<year> <copyright holders>", "2020 Somebody").replace("sublicense", "sublicence").upper()
    found = licences.scan_licences(documents(spark, " * ".join(other.split(" ")), mit + " more", "", None),
                                   licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [x.licence_id for x in found] == ["MIT", None, None, None]
    assert found[3].digest is None


def test_licences_match_however_they_are_wrapped(spark):
    known = licences.known_licences(spark).orderBy("licence_id").collect()
    notice = r"(?im)^([ \t]*copyright (?:\(c\)|[0-9<\[]).*)$"
    texts = []
    for separator in ("\n", "  ", "\n\n * "):
        for licence in known:
            parts = re.split(notice, licence.text)  # every second part is a notice, kept whole
            texts.append("\n".join(x if i % 2 else separator.join(x.split()) for i, x in enumerate(parts)))
    found = licences.scan_licences(documents(spark, *texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [x.licence_id for x in found] == [x.licence_id for x in known] * 3


def test_common_licences_are_known(spark):
    known = licences.known_licences(spark)
    found = {x.licence_id for x in licences.scan_licences(known.selectExpr("0L doc_id", "text"), known).collect()}
    assert found >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0",
                     "MIT", "MPL-2.0", "Unlicense"}


def test_queries_over_the_tables(spark, data_root):
    counts = {queries.private_spans: "doc_id", queries.duplicate_groups: "doc_id", queries.document_quality: "doc_id"}
    for query, key in counts.items():
        assert query(spark, f"{data_root}/sf0.01").select(key).count() == 1_000
    pieces = queries.packed_sequences(spark, f"{data_root}/sf0.01").collect()
    assert max(x.offset + x.length for x in pieces) == 2_048 and zlib.crc32(b"") not in {x.ids_crc32 for x in pieces}


def test_licences_are_known_in_the_forms_people_keep(spark):
    known = licences.known_licences(spark)
    texts = {x.licence_id: x.text for x in known.collect()}
    notice = "Copyright (c) <year> <copyright holders>"
    mit, bsd = texts["MIT"], texts["BSD-3-Clause"]
    # Changed by hand, as copies of these licences are.
    kept = {
        "MIT": [mit.replace("MIT License\n", "", 1), mit.replace("MIT License", "The MIT License (MIT)", 1),
                mit.replace(notice, "Copyright Example Authors, 2020")],
        "GPL-3.0": [texts["GPL-3.0"].replace("https://", "http://"), texts["GPL-3.0"].split("END OF TERMS")[0]],
        "Apache-2.0": [texts["Apache-2.0"].split("APPENDIX:")[0]],
        "BSD-3-Clause": [re.sub(r"(?i)the\s+copyright\s+holders?(?=\s+(nor|or|and))", "Example University", bsd)],
        None: [mit.replace("without restriction", "with restriction"), bsd.replace("Redistributions in binary form", "Copies"),
               mit.replace("MIT License", "Other License", 1)],
    }
    rows = [(name, text) for name, forms in kept.items() for text in forms]
    assert all(text not in texts.values() for _, text in rows)
    found = licences.scan_licences(documents(spark, *[x for _, x in rows]), known).orderBy("doc_id").collect()
    assert [x.licence_id for x in found] == [name for name, _ in rows]
