"""Words of a text for language identification: what counts as one, and the time it takes."""

from __future__ import annotations

from time import process_time

from reelrank.llm.language import LETTERS, words_of


def test_numerals_and_digits_part_words():
    assert words_of("Ab½cd x²y 3e_f Ⅳ ünï 一二") == LETTERS.findall("ab½cd x²y 3e_f ⅳ ünï 一二")
    assert words_of("Ab½cd x²") == ["ab", "cd", "x"]
    assert words_of(None) == words_of("½ 12") == []


def test_plain_words_take_no_slow_pattern():
    text = "the cat sät on la máquina " * 20_000  # made up for the test
    begin = process_time()
    found = words_of(text)
    middle = process_time()
    assert found == LETTERS.findall(text)
    assert 2 * (middle - begin) < process_time() - middle
