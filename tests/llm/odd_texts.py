"""Made-up texts that operators must survive: nulls, blanks, repeats, ties and a very long one."""

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix strong potions near a quiet river bank"
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, PROSE), (5, PROSE), (5, PROSE), (6, PROSE.upper()), (7, "é" * 300),
    (8, "a"), (None, PROSE + " again"), (9, "word " * 40_000), (10, "  two  spaces\n and　wide \x1c marks<|endoftext|> x "),
    (11, "x\x00y don't 'tis 12ab 3.4.5 #*$ | <b>"),
]
