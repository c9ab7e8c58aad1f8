"""Page trees against plain recursion, and markup that is easily misread. All pages are made up."""

from __future__ import annotations

import random
import re
import time

from dyadspark.llm.html_text import align, page_blocks


def size_of_match(a: list, b: list) -> int:
    """Simple tree matching as it is defined: the most nodes that match in order."""
    if a[0] != b[0]:
        return 0
    table = [[0] * len(b) for _ in a]
    for i in range(1, len(a)):
        for j in range(1, len(b)):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + size_of_match(a[i], b[j]))
    return 1 + table[-1][-1]


def nested(shape: str) -> list:
    stack = [[""]]
    for token in re.findall(r"\([^ ]+ |\)|\*", shape):
        if token == ")":
            stack.pop()
        else:
            stack[-1].append([token])
            if token != "*":
                stack.append(stack[-1][-1])
    return stack[0]


def kept(shape: str, slots: set[int]) -> str:
    """The tree's slots that are in ``slots``, with the blocks around them."""
    count = iter(range(10 ** 6))
    return re.sub(r"\*", lambda m: "*" if next(count) in slots else "", shape)


def some_tree(rng: random.Random, depth: int) -> str:
    return "".join("*" if depth == 0 or rng.random() < 0.4 else f"({rng.choice(['p', 'div'])} {some_tree(rng, depth - 1)})" for _ in range(rng.randrange(4)))


def test_alignment_matches_the_most_nodes():
    rng = random.Random(8)
    for _ in range(300):
        a, b = some_tree(rng, 3), some_tree(rng, 3)
        found = align(a, b)
        pairs = [(i, j) for i, j in enumerate(found) if j >= 0]
        assert [j for _, j in pairs] == sorted({j for _, j in pairs})
        # What is aligned reaches the best score on its own.
        ours, theirs = kept(a, {i for i, _ in pairs}), kept(b, {j for _, j in pairs})
        assert size_of_match(nested(ours), nested(theirs)) == size_of_match(nested(a), nested(b))


def test_long_lists_and_deep_pages():
    one, two = "(ul " + "(li *)" * 2000 + ")", "(ul " + "(li *)" * 1000 + "(li (p *))" + "(li *)" * 1000 + ")"
    began = time.perf_counter()
    found = align(one, two)
    assert time.perf_counter() - began < 0.5 and sum(j >= 0 for j in found) == 2000
    shape, texts = page_blocks("<div>x" * 5000)
    other = page_blocks("<div>x" * 4999 + "<p>y")[0]
    assert len(texts) == 5000 and align(shape, other)[:4999] == tuple(range(4999))


def test_names_and_attributes_that_only_sound_like_menus():
    for markup in ("<p title=it's>kept</p><p>more</p>", "<div class=social-science>kept</div>more", "<div id='search-engine-history'>kept</div>more",
                   "<div class='notice-of-appeal'><p>kept</div>more", "<div class=ad-hoc>kept</div>more", "<p data-x='a>b' title=\"c>d\">kept<p>more"):
        assert " ".join(page_blocks(markup)[1]) == "kept more", markup
    for markup in ("<div class=social-links>x</div>", "<div class='ad-slot-3'>x</div>", "<div id=site-footer>x</div>", "<div class=\"search-form\">x</div>"):
        assert page_blocks(markup + "kept")[1] == ["kept"], markup
