"""License wording as templates.

Words outside brackets are mandatory and must follow in this order. ``[...]`` is
optional wording, ``{n}`` stands for up to n replaceable words, such as names
and years. Case and punctuation don't matter.
"""

# Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, template): license texts and the notices that refer to them.
TEMPLATES = (
    ("mit", "under [the terms of] the mit license"),
    ("mit", "released under [an] mit license"),
    ("mit", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files [the software] to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [including the next paragraph] shall be
        included in all copies or substantial portions of the software
        [the software is provided as is without warranty of any kind]
    """),
    ("apache-2", "apache license version 2 [0]"),
    ("apache-2", "licensed under the apache license [version] 2 [0]"),
    ("apache-2", "licensed under apache 2 [0]"),
    ("cc-by-nc", "cc by nc [sa] [nd] [4 0]"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial"),
    ("isc", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies
    """),
    ("bsd", """
        redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met [1] redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the
        above copyright notice this list of conditions and the following disclaimer in the documentation and or
        other materials provided with the distribution
    """),
    ("gpl", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation either version {1} of the license
    """),
    ("all-rights-reserved", "copyright [c] {8} all rights reserved"),
)
