"""Phrases and notice templates used by the licence scanner."""

# Exact-match phrases, mapped to the label they assign.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Excerpts from the texts and standard notices of common licences, keyed by label. Phrases in square
# brackets are required: they distinguish similar licences, and a licence grant from a mention.
NOTICES = {
    "agpl": (
        "under the terms of the GNU [Affero General Public License]",
        "licensed under the GNU [Affero General Public License]",
        "[SPDX-License-Identifier: AGPL]",
    ),
    "apache-2.0": (
        "Licensed [under the Apache License], Version [2.0]",
        "[Apache License Version 2.0], January 2004",
        "[apache.org/licenses/LICENSE-2.0]",
        "[SPDX-License-Identifier: Apache-2.0]",
    ),
    "bsd": (
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
        "Use of this source code is [governed by a BSD-style license]",
        "[SPDX-License-Identifier: BSD]",
    ),
    "bsl-1.0": ("Distributed [under the Boost Software License], Version 1.0",),
    "cc-by": (
        "is licensed under a [Creative Commons Attribution 4.0] International License",
        "is licensed under a [Creative Commons Attribution 3.0] Unported License",
    ),
    "cc-by-nc": (
        "Licensed [under CC BY-NC]",
        "is licensed under a [Creative Commons Attribution-NonCommercial]",
        "[creativecommons.org/licenses/by-nc]",
    ),
    "cc-by-nd": (
        "Licensed [under CC BY-ND]",
        "is licensed under a [Creative Commons Attribution-NoDerivatives]",
        "[creativecommons.org/licenses/by-nd]",
    ),
    "cc-by-sa": (
        "Licensed [under CC BY-SA]",
        "is licensed under a [Creative Commons Attribution-ShareAlike]",
        "[creativecommons.org/licenses/by-sa]",
    ),
    "cc0": (
        "[CC0 1.0] Universal",
        "has [waived all copyright] and related or neighboring rights to",
        "[creativecommons.org/publicdomain/zero]",
    ),
    "epl": ("available under the terms of the [Eclipse Public License]",),
    "gfdl": (
        "modify this document under the terms of the GNU [Free Documentation License]",
    ),
    "gpl-2.0": (
        "licensed under the [GNU General Public License], [version 2]",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
        "[SPDX-License-Identifier: GPL-2.0]",
    ),
    "gpl-3.0": (
        "licensed under the [GNU General Public License], [version 3]",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
        "[SPDX-License-Identifier: GPL-3.0]",
    ),
    "isc": (
        "distribute this software for any purpose [with or without fee is hereby granted]",
        "[SPDX-License-Identifier: ISC]",
    ),
    "lgpl": (
        "under the terms of the GNU [Lesser General Public License]",
        "licensed under the GNU [Lesser General Public License]",
        "[SPDX-License-Identifier: LGPL]",
    ),
    "mit": (
        "Released [under the MIT License]",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
        "[SPDX-License-Identifier: MIT]",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
        "[SPDX-License-Identifier: MPL-2.0]",
    ),
    "unlicense": (
        "This is [free and unencumbered software] released into the [public domain]",
    ),
}
