"""Wording of common licences, as templates for `starmart.llm.licenses`.

`[[...]]` may be left out; `{{a-b}}` stands for any a to b words. The rest is mandatory.
"""

#: Short phrases that name a licence: phrase, label.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

#: Notices and full texts: label, template.
TEMPLATES = [
    ("mit-notice", "[[released]] [[distributed]] [[licensed]] under the [[terms of the]] mit license"),
    ("apache-2.0", "licensed under the apache license version 2.0"),
    (
        "gpl-3.0",
        "licensed under the [[terms of the]] gnu general public license version 3 [[or later]]",
    ),
    (
        "gpl-2.0",
        "licensed under the [[terms of the]] gnu general public license version 2 [[or later]]",
    ),
    (
        "gpl-notice",
        """free software you can redistribute it and or modify it under the terms of the gnu [[lesser]] [[affero]]
        general public license as published by the free software foundation either version {{1-2}} of the license
        or at your option any later version""",
    ),
    (
        "mit-text",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following
        conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software the software is provided as is without
        warranty of any kind express or implied including but not limited to the warranties of merchantability
        fitness for a particular purpose and noninfringement in no event shall {{1-20}} be liable for any claim
        damages or other liability whether in an action of contract tort or otherwise arising from out of or in
        connection with the software or the use or other dealings in the software""",
    ),
    (
        "isc",
        """permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {{1-20}} disclaims all warranties with regard to this software""",
    ),
    (
        "bsd",
        """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met [[1]] redistributions of source code must retain the above copyright
        notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must
        reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution [[3]] [[neither the name of {{1-20}} nor
        the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission]] this software is provided by {{1-20}} as is""",
    ),
    (
        "mpl-2.0",
        """subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not distributed with
        this file you can obtain one at [[http]] [[https]] mozilla org mpl 2.0""",
    ),
]
