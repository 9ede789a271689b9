import hashlib
import itertools
import random
import re

from cairn.llm import conversations
from cairn.llm.conversations import cheapest_edits, derive


def plain_edits(codes):
    """Cheapest edits by trying row after row all edits and up to three inserted messages before each and at the end."""
    best = {"": (0, "")}
    rows = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                for role in follow[last].replace("s", ""):
                    best[role] = min(best.get(role, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return best

    for own, fault in rows:
        after = {}
        for last, (cost, edits) in inserted(best).items():
            ways = [(last, cost + 3, "D")]
            if fault != "2":
                ways += [(r, cost + int(fault) + 2 * (how == "R"), how) for r in follow[last] for how in "KR" if (r == own if how == "K" else r != "s")]
            for role, price, how in ways:
                after[role] = min(after.get(role, (price, edits + how)), (price, edits + how))
        best = after
    return min(way for last, way in inserted(best).items() if last in ("", "a"))


def test_edits_match_trying_all():
    for n in range(5):
        for codes in itertools.product(("s0", "u0", "a0", "u1", "a2", "o0"), repeat=n):
            assert cheapest_edits("".join(codes)) == plain_edits("".join(codes))
    random.seed(2)
    for n in (63, 64, 65, 200, 700):
        codes = "".join(random.choice("suuaao") + random.choice("00012") for _ in range(n))
        assert cheapest_edits(codes) == plain_edits(codes) == next(iter(derive(codes).values()))


def plain_report(rows):
    """Report on one conversation, row by row; turns and texts as in the table."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x in rows))
    turns = [t for some, t, _, _ in rows if some]
    seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        stripped = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else ""
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        codes += (role[:1] if role[:1] in ("s", "u", "a") else "o") + {"": "0", "truncated": "1"}.get(fault, "2")
    cost, audit = plain_edits(codes)
    lines, at, last = [], iter(rows), ""
    for edit in audit:
        row = next(at) if edit != "I" else None
        if edit == "D":
            continue
        last = row[2][0] if edit == "K" else "a" if last == "u" else "u"
        lines.append(f"{row[2] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{row[3] if row else ''}")
    illegal = sum(p not in ("su", "ua", "au") for p in map("".join, zip(codes[::2], codes[2::2])))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_matches_plain_version(spark):
    # Chat turns made up for the test, many of them faulty.
    random.seed(4)
    texts = ["Yes.", "No! ", "and then", " \t", "", None, "Ünï?\n", "Really?", "a.b"]
    rows = []
    for conv in range(60):
        for turn in range(random.randrange(1, 9)):
            if random.random() < 0.9:
                row = (conv, turn * random.choice((1, 1, 1, 2)), random.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), random.choice(texts) )
                rows += [row] * random.choice((1, 1, 1, 2))
    rows = [r for i, r in enumerate(rows) if (r[0], r[1]) not in {(o[0], o[1]) for o in rows[:i] if o != r}]
    rows += [(70, None, "user", "No turn."), (70, 5, "assistant", "Five."), (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's.")]
    rows += [(71, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(500)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    repair = conversations.Repair(table)
    extra = table.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    got = {r[0]: tuple(r[1:]) for r in repair.report(extra).collect()}
    nothing = hashlib.sha256().hexdigest()
    want = {conv: plain_report([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}} | {99: (0, 0, 0, 0, 0, 0, "", nothing)}
    assert got == want
    assert conversations.Repair(table.limit(0)).report().count() == 0
