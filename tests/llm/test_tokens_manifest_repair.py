"""Byte-pair tokens, the dataset manifest and the repair of conversations, against plain Python versions."""

import base64
import random
import re
import zlib
from collections import Counter
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from os import environ

import pytest

from quarry.llm import byte_pairs, conversations, merkle, queries

SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def rank_file():
    return f"{environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_tokens_equal_the_library(docs, no_docs, rows, rank_file):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.encode_texts(docs, rank_file).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in got) == Counter(
        (r[0], tuple(library.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    assert byte_pairs.encode_texts(no_docs, rank_file).count() == 0
    with open(rank_file, "rb") as file:
        own, rng = byte_pairs.BytePairs(file.read()), random.Random(5)
    for letters in ("ab", "aaab", "theinr", "-=_#*. ", "0123 ½²", "éñü日本😀 ", "\n\t 　x", "'stredvlm "):
        for _ in range(300):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 80)))
            assert own.encode(text) == library.encode_ordinary(text), text
    assert own.encode("ab" * 30_000) == library.encode_ordinary("ab" * 30_000)


def test_split_pattern_knows_every_character():
    import regex

    every = "".join(f"a{c} {c}1{c}{c}" for c in map(chr, range(0x30000)) if not "\ud800" <= c <= "\udfff")
    want = regex.findall(byte_pairs.SPLIT, every)
    assert byte_pairs._splitter(byte_pairs.SPLIT, 0x110000).findall(every) == want
    common = every[: every.index("\U00010000") - 1]
    assert byte_pairs._splitter(byte_pairs.SPLIT, 1 << 16).findall(common) == regex.findall(byte_pairs.SPLIT, common)


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, proofs):
    """The top of these nodes; appends to the proofs of the leaves under each node the digests beside it."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            first = i // 8 * 8
            beside = "".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])
            for leaf in below:
                proofs[leaf].append(beside)
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        members = [sum(members[i : i + 8], []) for i in range(0, len(members), 8)]
    return nodes[0]


def plain_manifest(rows):
    def leaf(doc_id, text, lang, source, n_chars):
        shown = [doc_id, source, lang, n_chars, text]
        return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in shown))

    order = sorted((r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r), r) for r in rows)
    groups = [[x[4:] for x in group] for _, group in groupby(order, key=lambda x: x[:2])]
    proofs = [[[] for _ in group] for group in groups]
    subroots = [tree([x[0] for x in group], below) for group, below in zip(groups, proofs)]
    upper = [[] for _ in groups]
    root = tree(subroots, upper)
    for group, below, above, subroot in zip(groups, proofs, upper, subroots):
        for (digest, row), proof in zip(group, below):
            proof, folded = proof + above, digest
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None:
                folded = leaf(row[0], re.sub("[A-Z]", lambda x: x[0].lower(), row[1]), *row[2:])
            for left, right in proof:
                folded = h(left + folded + right)
            yield row[0], digest, subroot, root, h("".join(left + right for left, right in proof)), folded, folded == root


def test_manifest_equals_a_tree_built_in_memory(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i * 3 - 40, rng.choice(["Some Text é", "plain", "", None, "X" * i]), rng.choice(["en", "en", "en", "de", "é", "", None]), rng.choice(["a", None]), rng.choice([5, None]))
            for i in range(700)]
    rows += [(7000 + i, "One of its language", f"l{i}", "a", 1) for i in range(75)] + rows[:3]
    rows += [(10_000 + i, "Many of one language", "fr", "a", i) for i in range(8 * merkle.BLOCK // 7)] + [(None, "no number", "en", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, tree string, place long"
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = list(map(tuple, queries.dataset_manifest(spark, str(tmp_path)).collect()))
    assert Counter(got) == Counter(plain_manifest(rows))
    assert {r[-1] for r in got} == {True, False}
    assert merkle.manifest(docs.where("doc_id = 1000000")).count() == 0
    (alone,) = merkle.manifest(docs.where("doc_id = 7000")).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == ""


def plain_repair(rows):
    """Faults and cheapest edits of a conversation's (turn, role, text) rows by trying every edit at each row."""
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], h(r[2])))
    seen, faults = set(), []
    for _, role, text in order:
        body = text.rstrip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(i, last):
        if i == len(order):
            return {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}[last]
        role, extra, out, state = order[i][1], 3 * (faults[i] == "truncated"), [], last
        for added in range(4):
            ways = [(4, "D", state)]
            if faults[i] not in ("blank", "duplicate"):
                ways.append((3 + extra, "R", follow[state]))
                if role[:1] == follow[state] or (role[:1] == "s" and state == ""):
                    ways.append((extra, "K", role[:1]))
            for cost, edit, to in ways:
                rest = best(i + 1, to)
                out.append((3 * added + cost + rest[0], "I" * added + edit + rest[1]))
            state = follow[state]
        return min(out)

    cost, audit = best(0, "")
    repaired, left, state = [], iter(order), ""
    for edit in audit:
        if edit == "I":
            state = follow[state]
            repaired.append(("user:" if state == "u" else "assistant:"))
            continue
        _, role, text = next(left)
        if edit != "D":
            state = role[:1] if edit == "K" else follow[state]
            repaired.append(f"{role if edit == 'K' else 'user' if state == 'u' else 'assistant'}:{text}")
    turns = {r[0] for r in order} - {None}
    initials = [r[1][:1] for r in order]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, h("\n".join(repaired)))


def plain_damage(conv_id, turn, role, text):
    fault = zlib.crc32(f"{' ' if conv_id is None else conv_id}:{' ' if turn is None else turn}".encode()) % 20
    role, text = " " if role is None else role, " " if text is None else text
    text = "" if fault == 1 else re.sub("[.!?]", "", text) if fault == 2 else text
    return [(turn, "user" if fault == 4 else role, text)] * (0 if fault == 0 else 2 if fault == 3 else 1)


def test_repairs_equal_a_search_over_all_edits(spark, tmp_path):
    rng = random.Random(11)
    rows = []
    for conv_id in [*range(250), None]:  # chat turns made up for this test
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["system", "user", "assistant", "assistant", "tool", "", None]) if rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Yes.", "No", " ", "", None, "Why?\n", "é!"]) if rng.random() < 0.4 else f"Turn {turn}."
            rows.append((conv_id, rng.choice([turn, turn, turn, turn * 2, None]), role, text))
    rows += [(900, i, "user", "Same.") for i in range(60)] + [(901, i // 2, "assistant", f"Answer {i}") for i in range(70)] + rows[:5]
    spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, copies string").write.parquet(f"{tmp_path}/conversations.parquet")
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).extend(plain_damage(*row))
    got = {r[0]: tuple(r)[1:] for r in queries.repaired_conversations(spark, str(tmp_path)).collect()}
    assert got == {conv_id: plain_repair(group) for conv_id, group in groups.items()}
    empty = conversations.damage(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversations.plan_repairs(empty).count() == 0


def test_a_long_run_costs_as_much_as_its_rows():
    once = conversations.cheapest_edits([("u", 1)] * 5000)
    assert conversations.cheapest_edits([("u", 5000)]) == once and len(once[1].replace("I", "")) == 5000
    assert conversations.cheapest_edits([]) == (0, "") and conversations.cheapest_edits([("x", 3)]) == (12, "DDD")
