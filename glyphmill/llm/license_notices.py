"""Phrases and notice templates used for license detection."""

# License names that match anywhere in a text, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Excerpts from standard license notices, keyed by label. Square brackets mark mandatory phrases.
NOTICES = {
    "agpl": [
        "under the terms of the GNU [Affero General Public License] as published by the Free Software Foundation"
    ],
    "apache": [
        "Licensed under the [Apache License], Version 2.0",
        "Licensed to the [Apache Software Foundation] (ASF) under one or more [contributor license agreements]",
        "[SPDX-License-Identifier: Apache]-2.0",
    ],
    "bsd": [
        "[Redistribution] and [use] in [source] and [binary forms], with or without modification, are [permitted] "
        "provided that the following conditions are met",
        "Use of this source code is governed by a [BSD-style license]",
        "[SPDX-License-Identifier: BSD]",
    ],
    "bsl": ["Distributed under the [Boost Software License], Version 1.0"],
    "cc-by": [
        "Licensed under [CC BY 4.0]",
        "This work is licensed under a [Creative Commons Attribution 4.0] International License",
    ],
    "cc-by-nc": [
        "Licensed under [CC BY-NC] 4.0",
        "This work is licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under [CC BY-ND] 4.0",
        "This work is licensed under a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under [CC BY-SA] 4.0",
        "This work is licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ],
    "cc0": ["[CC0 1.0] Universal Public Domain Dedication"],
    "epl": ["made available under the terms of the [Eclipse Public License]"],
    "gfdl": ["under the terms of the [GNU Free Documentation License]"],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] "
        "as published by the Free Software Foundation",
        "licensed under the [GNU General Public License], version 3",
        "[SPDX-License-Identifier: GPL]",
    ],
    "isc": [
        "[Permission] to use, copy, modify, and/or distribute this software for any purpose with or [without fee]"
    ],
    "lgpl": [
        "under the terms of the GNU [Lesser General Public License] as published by the Free Software Foundation"
    ],
    "mit": [
        "[Permission] is [hereby granted, free] of [charge], to any person obtaining a copy of this software "
        "and associated documentation files",
        "Released under the [MIT License]",
        "[SPDX-License-Identifier: MIT]",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0"
    ],
    "proprietary": ["[All rights reserved]"],
    "unlicense": [
        "This is [free] and [unencumbered software] released into the public domain"
    ],
}

# Words that don't help identify a license. They are indexed only inside mandatory phrases.
STOP_WORDS = frozenset(
    "a and any are as by can for in is it of or that the this to with you".split()
)
