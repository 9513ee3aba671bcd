"""All turns here are made up for the tests."""

import random
import re
from hashlib import sha256

from costweave.llm.conversation_repair import CUT_OFF, DELETE, INSERT, REROLE, audit_conversations, cheapest_edits, repair_conversations


def brute_force(turns):
    """Try every edit string in order of cost: the cheapest legal one, ties to the ASCII-least."""
    best = []

    def extend(at, roles, letters, cost):
        if cost > limit:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, letters))
        for role in "ua":
            extend(at, roles + role, letters + "I", cost + INSERT)
        if at < len(turns):
            own, fault = turns[at]
            extend(at + 1, roles, letters + "D", cost + DELETE)
            if fault not in ("b", "d"):
                extra = CUT_OFF if fault == "t" else 0
                extend(at + 1, roles + own, letters + "K", cost + extra)
                for role in "ua":
                    extend(at + 1, roles + role, letters + "R", cost + REROLE + extra)

    for limit in range(0, 40):
        extend(0, "", "", 0)
        if best:
            return min(best)


def test_search_finds_the_cheapest_and_least_edits():
    draw = random.Random(3)
    for _ in range(250):
        turns = [(draw.choice("uuaas "), draw.choice(["", "", "", "b", "d", "t"])) for _ in range(draw.randint(0, 4))]
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_are_searched_in_parts():
    turns = [("ua"[i % 2], "") for i in range(3000)]
    for i in range(7, 3000, 53):
        turns[i] = ("u", "bdt"[i % 3])
    cost, letters = cheapest_edits(turns)
    roles, price, at = "", 0, 0
    for letter in letters:
        own, fault = turns[at] if letter != "I" else (None, None)
        at += letter != "I"
        price += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter] + (CUT_OFF if fault == "t" and letter != "D" else 0)
        roles += {"D": "", "K": own}.get(letter, "a" if roles[-1:] == "u" else "u")
    assert re.fullmatch("(s?(ua)+)?", roles) and price == cost and at == 3000


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "user", "cut of"), (2, None, None, None),
            (3, 1, "system", "Be kind."), (3, 2, "assistant", "Hello.\n"), (None, 1, "user", ""), (4, None, "tool", "x")]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {row[0]: tuple(row)[1:] for row in audit_conversations(df.repartition(3)).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes!")),
        2: (3, 1, 1, 1, 3, 14, "DKDR", digest("user:One.", "assistant:cut of")),
        3: (0, 0, 0, 0, 1, 3, "KIK", digest("system:Be kind.", "user:", "assistant:Hello.\n")),
        4: (0, 0, 0, 1, 0, 4, "D", digest()),
        None: (0, 1, 0, 0, 0, 4, "D", digest())}
    repaired = sorted((tuple(row) for row in repair_conversations(df).where("conv_id = 3").collect()))
    assert repaired == [(3, 0, 1, "system", "K", "Be kind."), (3, 1, None, "user", "I", ""), (3, 2, 2, "assistant", "K", "Hello.\n")]
    assert audit_conversations(df.limit(0)).count() == 0 and repair_conversations(df.limit(0)).count() == 0
