"""Fingerprints: exact edits, equality, and where texts differ."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from ledgerclean.llm.fingerprints import edit_start, fingerprint, fingerprint_documents, hash_tree, likeness
from .conftest import prose


def edited(rows: list[tuple]) -> list[tuple]:
    rows = sorted(((doc_id, text or "") for doc_id, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode()))
    found = []
    for (doc_id, text), (_, following) in zip(rows, [*rows[1:], *rows[:1]]):
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        found.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(),
                      fingerprint(hash_tree(text)), fingerprint(hash_tree(changed))))
    return found


def test_each_document_meets_the_next(documents, odd_documents, no_documents):
    for table in (documents, odd_documents, documents.limit(1)):
        found = fingerprint_documents(table).collect()
        assert sorted(map(str, (tuple(row)[:5] for row in found))) == sorted(
            map(str, edited([tuple(row) for row in table.select("doc_id", "text").collect()])))
    assert fingerprint_documents(no_documents).count() == 0


def test_edited_texts_are_nearer_than_other_texts(documents):
    found = fingerprint_documents(documents).where("n_chars > 500").collect()
    assert sum(row.near_edited > row.near_next for row in found) > 0.95 * len(found)


def passages(text: str) -> Counter:
    """The leaves that a stored fingerprint lists."""
    found = fingerprint(hash_tree(text)).split(":")[1].replace(",", "").replace(";", "")
    return Counter(found[at:at + 8] for at in range(0, len(found), 8))


def alike(first: str, second: str) -> float:
    return likeness(fingerprint(hash_tree(first)), fingerprint(hash_tree(second)))


def test_likeness_follows_from_the_fingerprints():
    text = "\n".join(prose(seed, 40) for seed in range(6)) + "\n\n" + prose(7, 40)
    for other in (text.upper(), text + text, text[300:], prose(3, 40), text.replace("\n", ""), "a"):
        ours, theirs = passages(text), passages(other)
        assert alike(text, other) == 2 * (ours & theirs).total() / (ours.total() + theirs.total())
    assert alike(text, text) == alike("", "") == 1 and alike("", text) == alike(text, "") == 0


def test_one_more_character_changes_only_passages_near_it():
    """Made-up text without punctuation, in Chinese and Latin characters, and a repetitive one."""
    draw = random.Random(3)
    for signs in ([chr(0x4E00 + at) for at in range(3000)], [*"abcdefghijklmnopqrstuvwxyz "]):
        text = "".join(draw.choices(signs, k=4000))
        for at in (0, 5, 1777, 4000):
            changed = text[:at] + "x" + text[at:]
            assert (passages(text) - passages(changed)).total() <= 5 and alike(text, changed) > 0.95
    assert 1 < passages("ab" * 3000).total() <= 6000


def test_trees_locate_edits():
    text = "\n".join(prose(seed, 40) for seed in range(6)) + "\n\n" + prose(7, 40)
    tree = hash_tree(text)
    assert edit_start(tree, hash_tree(text)) is None
    at = len(text) // 2
    changed = hash_tree(text[:at] + "#" + text[at + 1:])
    assert changed.digest != tree.digest and at - 129 <= edit_start(tree, changed) <= at
    assert alike(text, prose(50, 300)) < 0.1
