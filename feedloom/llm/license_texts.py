"""Wordings of common licenses and notices, by label, with phrases that none of its versions lacks."""

#: label: (text, mandatory phrases in the order of the text)
WORDINGS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        ("redistribution and use in source and binary forms", "must retain the above copyright notice"),
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        ("permission to use copy modify", "with or without fee is hereby granted"),
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not "
        "be misrepresented; you must not claim that you wrote the original software.",
        ("permission is granted to anyone to use", "alter it and redistribute it freely", "must not be misrepresented"),
    ),
    "boost": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, "
        "and to prepare derivative works of the Software.",
        ("obtaining a copy of the software and accompanying documentation", "to prepare derivative works of the software"),
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
        "means.",
        ("free and unencumbered software", "anyone is free to copy"),
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You "
        "may obtain a copy of the License at the address below. Unless required by applicable law or agreed to in writing, software distributed "
        "under the License is distributed on an \"AS IS\" BASIS, without warranties or conditions of any kind, either express or implied.",
        ("except in compliance with the license", "unless required by applicable law"),
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the "
        "hope that it will be useful, but without any warranty.",
        ("the gnu general public license", "published by the free software foundation"),
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        ("lesser general public license", "published by the free software foundation"),
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ("affero general public license", "published by the free software foundation"),
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at the address below.",
        ("mozilla public license", "copy of the mpl was not distributed"),
    ),
    "cc0": (
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the "
        "work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
        ("dedicated the work to the public domain", "all related and neighboring rights"),
    ),
}

#: label: how a text names the license in short
NAMES = {
    "lgpl": ("lesser general public license",),
    "agpl": ("affero general public license",),
    "mpl": ("mozilla public license",),
    "bsd": ("bsd license", "2 clause bsd", "3 clause bsd"),
    "isc": ("isc license",),
    "zlib": ("zlib license",),
    "boost": ("boost software license",),
    "cc0": ("cc0 1 0", "public domain dedication"),
    "cc-by": ("cc by 4 0", "creative commons attribution 4 0"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives"),
}

#: label: the names that every scan reports place by place
BASE_NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
