"""Licence notice templates, and synthetic training paragraphs generated from them."""

import random
from itertools import chain
from typing import NamedTuple

NONE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common names of the licences in each family.
_LICENCE_NAMES = {
    "agpl": ["the GNU Affero General Public License", "the AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "artistic": ["the Artistic License", "Artistic-2.0"],
    "bsd": ["the BSD License", "a BSD-style license", "BSD-3-Clause", "BSD-2-Clause"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "gfdl": ["the GNU Free Documentation License", "the GFDL", "GFDL-1.3"],
    "gpl": [
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ],
    "isc": ["the ISC License", "ISC"],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["the MIT License", "the MIT Licence", "MIT"],
    "mpl": ["the Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "the Unlicense"],
}

# Standard notices and clauses that are unique to one licence family.
_CLAUSES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
        "royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction."
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Format strings that declare a licence by name: in a sentence, as a label, or as a dual licence.
_DECLARATIONS = [
    "licensed under {}",
    "released under {}",
    "distributed under {}",
    "available under {}",
    "published under {}",
    "under the terms of {}",
    "is governed by {}",
    "are subject to {}",
]
_LABELS = ["License: {}", "SPDX-License-Identifier: {}"]
_DUAL_LICENCE_FORMATS = ["{} OR", "OR {}", "{} AND", "AND {}"]
_TITLE_FORMAT = "{} Version"

_GNU_FAMILIES = ("agpl", "gfdl", "gpl", "lgpl")
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {} "
    "as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version."
)

_OTHER_LICENCE_NAMES = [
    "the Eclipse Public License",
    "the Boost Software License",
    "the Open Government Licence",
    "the European Union Public Licence",
    "the SIL Open Font License",
    "a commercial license",
    "a custom license",
    "the License",
    "the end user license agreement",
]

_SUBJECTS = [
    "",
    "",
    "This work is",
    "This file is",
    "The code is",
    "Content is",
    "Copyright 2020.",
]
_ENDINGS = [
    "",
    "",
    "version 2",
    "version 3",
    "version 3 or later",
    "1.0",
    "see the LICENSE file",
]
_VERSION_LINES = [
    "",
    "Version 2, June 1991",
    "Version 3, 29 June 2007",
    "Version 1.1",
    "Version 2.0",
]

# Phrases for sentences that name a licence without granting it.
_NEGATIONS = [
    "is not",
    "are not",
    "was never",
    "is no longer",
    "isn't",
    "cannot be",
    "must not be",
]
_MENTIONS = [
    "If this is what you want to do, use {} instead of this License.",
    "We recommend a free software license such as {} for your own examples.",
    "You have permission to link or combine it with a work licensed under {}.",
    "The operator of such a site may republish it under {} at any time before then.",
    "It complements {}, which is designed for other works.",
    "This license is quite different from {}.",
    "Is this compatible with {}?",
    "The article explains the history of {} and compares it with others.",
    "Secondary License means {}.",
]

# Prose that uses licence vocabulary but does not declare a licence.
_HARD_NEGATIVES = [
    "She lost her driving license last year.",
    "The restaurant is licensed to sell wine.",
    "He studied at MIT and at a public university.",
    "The Apache server was restarted after the update.",
    "The Apache lived in the south west.",
    "The album was released under pressure from the label.",
    "All seats are reserved for the general public.",
    "Human rights belong to all people.",
    "The gnu is a large antelope.",
    "Version 2.0 of the software is available for download.",
    "Version 4.0 was released in March, and 3.0 is no longer supported.",
    "Permission was granted to use the hall free of charge.",
    "The food was distributed under the bridge.",
    "The book was published under another name.",
    "Mozilla and BSD are well known in the free software world.",
    "The domain of this function is the set of all files.",
    "Under the terms of the treaty the land is governed by the council.",
    "Creative work needs a copy of the source and some time.",
]

# Words common to both notices and ordinary text, grouped by how they co-occur in prose.
_PROSE_WORDS = [
    "the of and to a in is it that this for with as by on be are was or from at".split(),
    "der die das und mit von zu den im ist ein alle".split(),
    "de la los le les et en un une tous todos".split(),
    (
        "the the a of to is this under under not any all you can may has been no work use part "
        "free public released distributed available published governed terms general version "
        "file code content 1 2 3 4 0"
    ).split(),
]


class Template(NamedTuple):
    """Reference text that confirms a family. The licence ``name`` within it must match in full."""

    text: str
    name: str = ""


def templates() -> dict[str, list[Template]]:
    """Return the templates used to confirm each licence family."""

    def build_name_templates(name: str) -> list[Template]:
        bare_name = _strip_article(name)
        texts = [wording.format(name) for wording in _DECLARATIONS]
        formats = [
            *_LABELS,
            _TITLE_FORMAT,
            *(_DUAL_LICENCE_FORMATS if name == bare_name else []),
        ]
        return [
            Template(text, bare_name)
            for text in (*texts, *(fmt.format(bare_name) for fmt in formats))
        ]

    return {
        family: [*map(Template, _CLAUSES.get(family, []))]
        + [
            template
            for name in _LICENCE_NAMES.get(family, [])
            for template in build_name_templates(name)
        ]
        for family in sorted(_LICENCE_NAMES.keys() | _CLAUSES.keys())
    }


def generate_synthetic_paragraphs(
    n_per_class: int = 300, seed: int = 0
) -> list[dict[str, str]]:
    """Generate ``text`` and ``family`` rows: notices in varied wording and context, plus prose.

    A dual-licence paragraph is labelled with only one of its two licences.
    """
    rng = random.Random(seed)
    all_names = [name for names in _LICENCE_NAMES.values() for name in names]
    identifiers = [name for name in all_names if " " not in name]
    # Long paragraphs contain most common words, so no such word should determine the class alone.
    all_words = [*chain(*_PROSE_WORDS), *" ".join(_NEGATIONS).split()]

    def generate_prose(n_words: int) -> str:
        words = rng.choice([*_PROSE_WORDS, all_words])
        return " ".join(rng.choices([*words, *["word"] * (len(words) // 2)], k=n_words))

    def add_noise(text: str) -> str:
        """Pad the text with prose and randomly drop words, but never words of a licence name."""
        words = text.split()
        retained_words = [
            w
            for w in words
            if len(words) < 16 or not w.islower() or rng.random() > 0.05
        ]
        n_before = rng.choice([0, 0, 0, 5, 60, 200])
        n_after = rng.choice([0, 0, 9])
        return " ".join(
            [generate_prose(n_before), *retained_words, generate_prose(n_after)]
        )

    def generate_notice(family: str, names: list[str]) -> str:
        if family in _CLAUSES and (not names or rng.random() < 0.3):
            return add_noise(rng.choice(_CLAUSES[family]))
        name = rng.choice(names)
        format_selector = rng.random()
        if format_selector < 0.15 and " " in _strip_article(name):
            return f"{_strip_article(name)} {rng.choice(_VERSION_LINES)}"
        if format_selector < 0.2 and name in identifiers:
            return " OR ".join(rng.sample([name, rng.choice(identifiers)], 2))
        if format_selector < 0.35:
            return add_noise(rng.choice(_LABELS).format(_strip_article(name)))
        if format_selector < 0.5 and family in _GNU_FAMILIES:
            return add_noise(_GNU_NOTICE.format(name))
        declaration = rng.choice(_DECLARATIONS).format(name)
        return add_noise(
            f"{rng.choice(_SUBJECTS)} {declaration} {rng.choice(_ENDINGS)}."
        )

    def generate_near_miss() -> str:
        """Generate a sentence that is worded like a declaration but names no licence."""
        wording = rng.choice([text for text in _DECLARATIONS if "icense" not in text])
        return f"{rng.choice(_SUBJECTS)} {wording.format(rng.choice(['the word', 'a word']))}."

    def generate_negation() -> str:
        wording = rng.choice(
            [text for text in _DECLARATIONS if text.endswith("under {}")]
        )
        subject = rng.choice(_SUBJECTS).removesuffix("is")
        return f"{subject} {rng.choice(_NEGATIONS)} {wording.format(rng.choice(all_names))}."

    def generate_mention() -> str:
        return rng.choice(_MENTIONS).format(rng.choice(all_names))

    names_by_class = {
        family: _LICENCE_NAMES.get(family, []) for family in templates()
    } | {UNKNOWN: _OTHER_LICENCE_NAMES}
    rows = []
    for _ in range(n_per_class):
        rows += [
            (generate_notice(family, names), family)
            for family, names in names_by_class.items()
        ]
        negatives = (
            *rng.sample(_HARD_NEGATIVES, 2),
            generate_near_miss(),
            generate_mention(),
            generate_negation(),
            generate_negation(),
        )
        rows += [(add_noise(text), NONE) for text in negatives]
        rows += [
            (generate_prose(rng.randint(1, max_words)), NONE)
            for max_words in (5, 15, 30, 100, 300)
        ]
    return [{"text": text.strip(), "family": family} for text, family in rows]


def _strip_article(name: str) -> str:
    return name.removeprefix("the ").removeprefix("a ")
