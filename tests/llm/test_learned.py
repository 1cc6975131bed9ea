"""Toxicity and secret models on texts and findings made up for the test; the credentials are random strings."""

from __future__ import annotations

import random
import zlib

import pytest

from orderlake.llm import jobs, secret_scan, toxicity

WORDS = [a + b + c for a in ("ba", "de", "li", "mo") for b in ("ra", "ne", "ti", "so") for c in ("", "n", "st")]


def prose(chance: random.Random, sentences: int) -> list[str]:
    return [" ".join(chance.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences)]


@pytest.fixture(scope="module")
def judged(spark):
    chance, rows = random.Random(6), []
    for k in range(1200):
        text, toxic = prose(chance, chance.randint(1, 12)), int(k % 5 == 0)
        if toxic:
            place = chance.randrange(len(text))
            text[place] = text[place].replace(" ", f" {chance.choice(('grumbole', 'snarvik'))} ", 1)
        rows.append((k, " ".join(text), toxic))
    rows += [(5000, None, 0), (5001, "", None), (5002, "word " * 50_000, 0)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_toxicity_and_the_offending_sentence(judged):
    rows, docs = judged
    labels = docs.select("doc_id", "toxic").where("doc_id % 4 <> 0")
    model = toxicity.train(toxicity.training_rows(docs, labels))
    found = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    held = [r for r in rows if r[0] % 4 == 0 and r[0] < 5000]
    assert sum((found[k]["score"] >= 0.5) == toxic for k, _, toxic in held) >= 0.98 * len(held)
    right = 0
    for k, text, toxic in held:
        if toxic:
            sentence = " ".join(text.split(" ")[found[k]["worst_piece"]:]).split(".")[0]
            right += "grumbole" in sentence or "snarvik" in sentence
    assert right >= 0.95 * sum(t for _, _, t in held)
    assert found[5000]["score"] == found[5001]["score"] == 0


def test_toxicity_without_labels_or_documents(judged):
    _, docs = judged
    model = toxicity.train(toxicity.training_rows(docs, docs.select("doc_id", "toxic").limit(0)))
    assert toxicity.score_documents(docs.where("doc_id < 9"), model).where("score >= 0.5").count() == 0
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def leaky(spark):
    chance, rows, secrets = random.Random(11), [], {}
    code = lambda alphabet, n: "".join(chance.choices(alphabet, k=n))
    for k in range(300):
        text = prose(chance, 4)
        kind = k % 6
        if kind == 0:
            secrets[k] = "AKIA" + code("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 14) + "42"
            text.insert(2, f"Use {secrets[k]} here.")
        elif kind == 1:
            secrets[k] = code("0123456789abcdef", 30) + "7a1"
            text.insert(1, f'token = "{secrets[k]}"')
        elif kind == 2:
            text.insert(1, f"Mail {code('abcdef', 6)}.{k}@mail1.example.com today.")
        elif kind == 3:
            text.insert(1, f"Read https://example.com/page{k}/index.html now.")
        rows.append((k, "\n".join(text), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "no digits", "x")]
    return secrets, spark.createDataFrame(rows, "doc_id bigint, text string, secret string").repartition(4)


def test_secrets_are_found_and_masked(leaky):
    secrets, docs = leaky
    found = {(r["doc_id"], r["secret"]) for r in secret_scan.scan(docs).where("is_secret").collect()}
    assert found == set(secrets.items())
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = secret_scan.redacted(docs)
    assert clean.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {
        k: t.replace(secrets[k], "[secret]") if k in secrets else t for k, t in before.items()}


def test_short_and_plain_values_after_a_credential_name(spark, leaky):
    # made-up credentials
    texts = {1000: ("See  password=Tr0ub4dor now, not Tr0ub4dors.", "See  password=[secret] now, not Tr0ub4dors."),
             1001: ("the password: correct-horse-battery\n\tis old", "the password: [secret]\n\tis old"),
             1002: ('token = "t"; a tart', 'token = "[secret]"; a tart'),
             1003: ("Author: Smith wrote", "Author: Smith wrote")}
    docs = leaky[1].union(spark.createDataFrame([(k, t, "x") for k, (t, _) in texts.items()], leaky[1].schema))
    found = {(r["doc_id"], r["secret"]) for r in secret_scan.candidates(docs).where("doc_id >= 1000").collect()}
    assert found >= {(1000, "Tr0ub4dor"), (1001, "correct-horse-battery"), (1002, "t")} and 1003 not in dict(found)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redacted(docs).where("doc_id >= 1000").collect()}
    assert clean == {k: t for k, (_, t) in texts.items()}


def test_plain_prose_after_a_credential_name_stays(spark, leaky):
    texts = ["Password: required for all users", "The secret: never give up", "token: see the manual", "Author: smith_2019_review",
             "The password is weak.", "Authority: city_hall_2021 said so", "Passwords: changed."]
    # made-up credentials
    given = {"password: hunter7": "hunter7", "The secret: x9!kk never tell": "x9!kk", "token => abcdefgh": "abcdefgh"}
    docs = leaky[1].union(spark.createDataFrame([(1000 + k, t, "x") for k, t in enumerate([*texts, *given])], leaky[1].schema))
    clean = [r["text"] for r in secret_scan.redacted(docs).where("doc_id >= 1000").orderBy("doc_id").collect()]
    assert clean == texts + [t.replace(secret, "[secret]") for t, secret in given.items()]


def test_secrets_of_documents_without_a_key(spark, leaky):
    # a made-up credential
    rows = spark.createDataFrame([(None, "password: hunter7", "x"), (None, "nothing here", "x"), (None, None, "x")], leaky[1].schema)
    clean = [r["text"] for r in secret_scan.redacted(leaky[1].union(rows)).where("doc_id is null").collect()]
    assert sorted(clean, key=str) == [None, "nothing here", "password: [secret]"]


def test_scan_without_findings(leaky):
    _, docs = leaky
    for none in (docs.limit(0), docs.where("doc_id >= 900")):
        assert secret_scan.scan(none).count() == 0
        assert secret_scan.redacted(none).count() == none.count()


def test_toxicity_job_marks_held_out_documents_and_predicts_by_half(spark, small):
    rows = jobs.toxicity_scores(spark, small).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == jobs.table(spark, small, "documents").count()
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
