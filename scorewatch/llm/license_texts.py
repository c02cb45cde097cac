"""License wordings to look for: (license, words that its wording can't lack, text).

The texts are the public notices and permission texts of the licenses. Names of
holders and years are left out, as they differ from copy to copy.
"""

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without "
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the "
    "Software.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
    "in all copies.")
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = _BSD_2 + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.")
_APACHE_2 = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
    "in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0")
_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{} as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version.")
_MPL_2 = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
    "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
    "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
    "a compiled binary, for any purpose, commercial or non-commercial, and by any means.")

LICENSE_TEXTS = [
    ("MIT", {"granted", "furnished"}, _MIT),
    ("MIT", {"mit"}, "Released under the MIT License."),
    ("MIT", {"mit"}, "Licensed under the MIT License."),
    ("ISC", {"granted", "fee"}, _ISC),
    ("BSD-2-Clause", {"redistribution", "binary"}, _BSD_2),
    ("BSD-3-Clause", {"redistribution", "endorse"}, _BSD_3),
    ("Apache-2.0", {"apache", "2.0"}, _APACHE_2),
    ("Apache-2.0", {"apache", "2.0"}, "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", {"general", "2"}, _GPL.format("General Public License", 2)),
    ("GPL-3.0", {"general", "3"}, _GPL.format("General Public License", 3)),
    ("LGPL-3.0", {"lesser", "3"}, _GPL.format("Lesser General Public License", 3)),
    ("AGPL-3.0", {"affero", "3"}, _GPL.format("Affero General Public License", 3)),
    ("GPL-2.0", {"gnu", "general", "2"},
     "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", {"gnu", "general", "3"},
     "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", {"mozilla", "2.0"}, _MPL_2),
    ("Unlicense", {"unencumbered"}, _UNLICENSE),
    ("CC-BY-4.0", {"cc", "by", "4.0"}, "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", {"cc", "by-sa", "4.0"}, "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", {"cc", "by-nc", "4.0"}, "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", {"creative", "attribution", "4.0"},
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", {"creative", "attribution-sharealike", "4.0"},
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", {"creative", "attribution-noncommercial", "4.0"},
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
     "License."),
]
