"""Licence text templates for the scanner. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled licence text. Phrases must match in full and are reported even inside a notice."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = (
    Template("cc-by", "CC BY", is_phrase=True),
    Template("gpl", "General Public License", is_phrase=True),
    Template("reserved", "All rights reserved", is_phrase=True),
)

# Common one-line notices for public licences, and the opening text of their standard headers.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd", "under the BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template(
        "gpl-2.0",
        """is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of
        the License, or (at your option) any later version.""",
    ),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-3.0",
        """is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of
        the License, or (at your option) any later version.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "lgpl",
        """is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation""",
    ),
    Template("mit", "under the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template("mpl-2.0", "Mozilla Public License Version 2.0"),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
