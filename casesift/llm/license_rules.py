"""Licence detection rules, in priority order.

Each pattern is a regex over lower-case words joined by single spaces, so "GPL-2.0+" is normalized to "gpl 2 0". Angle
brackets mark the pattern's keyword, or keyword alternatives, which should be rare in ordinary text.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence label, the pattern that detects it, and the confidence of a match."""

    label: str
    pattern: str
    confidence: float


# Regex fragments shared by several patterns.
PATTERN_MACROS = {
    "{published_as}": "(as published by the free software foundation )?(either )?(version |v ?)",
    "{any_version}": r"( version \d( \d)?)?",
}


def _parse_rules(confidence: float, table: str) -> tuple[Rule, ...]:
    for macro, expansion in PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    return tuple(
        Rule(*line.split(maxsplit=1), confidence) for line in table.strip().splitlines()
    )


# Statements that a licence does not apply. Each match spans the licence name, which suppresses its detection.
NEGATION_RULES = _parse_rules(
    0.6,
    r"""
    denied  (not|never|no longer) <licensed|licenced> under (the )?(\S+ ){1,4}?licen[sc]e{any_version}
    denied  (not|no longer) (released|distributed|available) under (the )?(\S+ ){1,4}<license|licence>{any_version}
    denied  (not|never|no longer) in the public <domain>
""",
)

# Machine-readable SPDX tags.
TAG_RULES = _parse_rules(
    1.0,
    r"""
    mit-0          <spdx> license identifier mit 0
    mit            <spdx> license identifier mit
    apache-2       <spdx> license identifier apache 2 0
    apache-1.1     <spdx> license identifier apache 1 1
    agpl-3         <spdx> license identifier agpl 3 0( only| or later)?
    lgpl-3         <spdx> license identifier lgpl 3 0( only| or later)?
    lgpl-2.1       <spdx> license identifier lgpl 2 1( only| or later)?
    lgpl-2         <spdx> license identifier lgpl 2 0( only| or later)?
    gpl-3          <spdx> license identifier gpl 3 0( only| or later)?
    gpl-2          <spdx> license identifier gpl 2 0( only| or later)?
    gfdl           <spdx> license identifier gfdl 1 [123]( only| or later)?
    bsd-4-clause   <spdx> license identifier bsd 4 clause
    bsd-3-clause   <spdx> license identifier bsd 3 clause( clear)?
    bsd-2-clause   <spdx> license identifier bsd 2 clause( patent)?
    0bsd           <spdx> license identifier 0bsd
    isc            <spdx> license identifier isc
    mpl-2          <spdx> license identifier mpl 2 0
    mpl-1.1        <spdx> license identifier mpl 1 1
    epl-2          <spdx> license identifier epl 2 0
    epl-1          <spdx> license identifier epl 1 0
    cddl           <spdx> license identifier cddl 1 [01]
    eupl           <spdx> license identifier eupl 1 [012]
    boost          <spdx> license identifier bsl 1 0
    busl           <spdx> license identifier busl 1 1
    zlib           <spdx> license identifier zlib
    artistic       <spdx> license identifier artistic [12] 0
    ofl            <spdx> license identifier ofl 1 [01]
    python         <spdx> license identifier (python|psf) 2 0
    postgresql     <spdx> license identifier postgresql
    unlicense      <spdx> license identifier unlicense
    cc0            <spdx> license identifier cc0 1 0
""",
)

# URLs of licence texts.
URL_RULES = _parse_rules(
    0.95,
    r"""
    cc-by-nc-nd    <creativecommons> org licenses by (nc nd|nd nc)
    cc-by-nc-sa    <creativecommons> org licenses by nc sa
    cc-by-nc       <creativecommons> org licenses by nc
    cc-by-nd       <creativecommons> org licenses by nd
    cc-by-sa       <creativecommons> org licenses by sa
    cc-by          <creativecommons> org licenses by
    cc0            <creativecommons> org publicdomain zero
    public-domain  <creativecommons> org (publicdomain mark|licenses publicdomain)
    apache-2       <apache> org licenses license 2 0
    agpl-3         <gnu> org licenses agpl( 3 0)?
    lgpl-3         <gnu> org licenses lgpl( 3 0)?
    lgpl-2.1       <gnu> org licenses (old licenses )?lgpl 2 1
    gpl-3          <gnu> org licenses gpl( 3 0)?
    gpl-2          <gnu> org licenses (old licenses )?gpl 2 0
    gfdl           <gnu> org (licenses|copyleft) fdl
    mit            <opensource> org licenses? mit( license)?
    bsd-3-clause   <opensource> org licenses? bsd 3 clause
    bsd-2-clause   <opensource> org licenses? bsd (2 clause|license php)
    isc            <opensource> org licenses? isc
    mpl-2          <mozilla> org (\S+ \S+ )?mpl 2 0
    epl-2          <eclipse> org legal epl (2 0|v20)
    epl-1          <eclipse> org legal epl v10
    boost          <boost> org license 1 0
    odbl           <opendatacommons> org licenses odbl
    odc-by         <opendatacommons> org licenses by
    pddl           <opendatacommons> org licenses pddl
    ogl            <nationalarchives> gov uk doc open government licence
    ofl            scripts <sil> org ofl
    unlicense      <unlicense> org
""",
)

# Excerpts from licence texts.
LICENSE_TEXT_RULES = _parse_rules(
    0.95,
    r"""
    mit            permission is <hereby> granted free of charge to any person obtaining a copy of this software
    mit            the above <copyright> notice and this permission notice shall be included in all copies
    boost          permission is <hereby> granted free of charge to any person or organization obtaining a copy
    ofl            permission is <hereby> granted free of charge to any person obtaining a copy of the font software
    apache-2       you may not use this file except in <compliance> with the license
    apache-2       licensed to the <apache> software foundation asf under one or more contributor license agreements
    isc            for any purpose with or without fee is <hereby> granted provided that the above copyright notice
    0bsd           for any purpose with or without fee is <hereby> granted the software is provided as is
    postgresql     without fee and without a written agreement is <hereby> granted
    bsd-4-clause   all advertising materials <mentioning> features or use of this software must display
    bsd-3-clause   be used to <endorse> or promote products derived from this software
    bsd            <redistribution> and use in source and binary forms with or without modification are permitted
    zlib           the origin of this software must not be <misrepresented>
    mpl-2          this source code form is subject to the terms of the <mozilla> public license v 2 0
    unlicense      this is free and <unencumbered> software released into the public domain
    cc0            has <waived> all copyright and related or neighbou?ring rights
    gfdl           with no <invariant> sections no front cover texts and no back cover texts
    fsf-permissive permitted in any medium without <royalty> provided the copyright notice and this notice are preserved
    beerware       you think this stuff is worth it you can buy me a <beer> in return
    json           the software shall be used for good not <evil>
    cc-by          permits <unrestricted> use distribution and reproduction in any medium provided the original
""",
)

# Full licence names.
NAME_RULES = _parse_rules(
    0.9,
    r"""
    agpl-3         (gnu )?<affero> general public licen[sc]e {published_as}3( 0)?
    agpl           (gnu )?<affero> (general public licen[sc]e|gpl)
    lgpl-3         (gnu )?<lesser> general public licen[sc]e {published_as}3( 0)?
    lgpl-2.1       (gnu )?<lesser> general public licen[sc]e {published_as}2 1
    lgpl-2         <gnu> library general public licen[sc]e
    lgpl           (gnu )?<lesser> (general public licen[sc]e|gpl)
    gpl-3          <gnu> (general )?public licen[sc]e {published_as}3( 0)?
    gpl-2          <gnu> (general )?public licen[sc]e {published_as}2( 0)?
    gpl-3          version 3 of the <gnu> general public licen[sc]e
    gpl-2          version 2 of the <gnu> general public licen[sc]e
    gpl            <gnu> (general )?public licen[sc]e
    gfdl           <gnu> free documentation licen[sc]e
    apache-2       <apache> (software )?licen[sc]e (version |v ?)?2 0
    apache-2       <apache> (v ?)?2( 0)? licen[sc]ed?
    apache-1.1     <apache> (software )?licen[sc]e (version |v ?)?1 1
    apache         <apache> (software )?licen[sc]e
    mit-0          mit no <attribution>( licen[sc]e)?
    mit            (terms of|subject to|covered by|governed by) (the|an) mit (style )?<license|licence>
    mit            under (an mit|the mit x11|the expat|the x11) <license|licence>
    mit            under the mit <licence>
    mit            the mit <license> mit
    bsd-4-clause   (4 clause|four clause|original) <bsd> licen[sc]e
    bsd-3-clause   (3 clause|three clause|new|modified|revised) <bsd> licen[sc]e
    bsd-2-clause   (2 clause|two clause|simplified) <bsd> licen[sc]e
    bsd-2-clause   <freebsd> licen[sc]e
    0bsd           zero clause <bsd>( licen[sc]e)?
    bsd            <bsd> (style |like )?licen[sc]ed?
    isc            <isc> licen[sc]ed?
    mpl-2          <mozilla> public licen[sc]e (version |v ?)?2( 0)?
    mpl-1.1        <mozilla> public licen[sc]e (version |v ?)?1 1
    mpl            <mozilla> public licen[sc]e
    epl-2          <eclipse> public licen[sc]e (version |v ?)?2( 0)?
    epl-1          <eclipse> public licen[sc]e (version |v ?)?1( 0)?
    epl            <eclipse> public licen[sc]e
    bsd-3-clause   <eclipse> distribution licen[sc]e
    cddl           common development and distribution <license|licence>
    cpl            common public <license|licence>
    eupl           european union public <license|licence>
    osl            open software <license|licence>
    afl            academic free <license|licence>
    ecl            educational community <license|licence>
    upl            universal <permissive> licen[sc]e
    boost          <boost> software licen[sc]e
    zlib           <zlib> (libpng )?licen[sc]e
    artistic       <artistic> licen[sc]e (version |v ?)?[12] 0
    artistic       under the same terms as <perl> itself
    python         python software foundation <license|licence>
    postgresql     <postgresql> licen[sc]e
    openssl        <openssl> licen[sc]e
    ncsa           (university of illinois )?<ncsa> open source licen[sc]e
    lppl           <latex> project public licen[sc]e
    ms-pl          <microsoft> public licen[sc]e
    ms-rl          <microsoft> reciprocal licen[sc]e
    ofl            <sil> open font licen[sc]e
    cecill         <cecill> ([bc] )?(free software )?licen[sc]e
    mulan          <mulan> (permissive software licen[sc]e|psl)
    busl           business source <license|licence>
    sspl           server side public <license|licence>
    elastic        <elastic> licen[sc]e (version |v ?)?2( 0)?
    polyform       <polyform> (noncommercial|shield|strict|perimeter|small business|free trial) licen[sc]e
    commons-clause <commons> clause licen[sc]e condition
    cc-by-nc-nd    (creative commons )?<attribution> non ?commercial no ?deriv(s|atives?( works)?)
    cc-by-nc-sa    (creative commons )?<attribution> non ?commercial share ?alike
    cc-by-nc       (creative commons )?<attribution> non ?commercial
    cc-by-nd       (creative commons )?<attribution> no ?deriv(s|atives?( works)?)
    cc-by-sa       (creative commons )?<attribution> share ?alike
    cc-by          creative commons <attribution>
    cc-by          <attribution> [1-4] [05] (international|unported|generic)
    cc0            creative <commons> (zero|public domain dedication)
    cc             creative <commons> licen[sc]ed?
    odbl           (open data commons )?open database <license|licence>
    odc-by         open data commons <attribution> licen[sc]e
    pddl           public domain <dedication> and licen[sc]e
    cdla           community data <license|licence> agreement
    ogl            open government <license|licence>
    free-art       free art <license|licence>
    openrail       responsible ai <license|licence>
""",
)

# Basic phrases for three common licences. Reports count these matches even when they are suppressed.
BASE_PHRASE_RULES = _parse_rules(
    0.85,
    r"""
    mit            under the mit <license>
    apache-2       <apache> license version 2
    cc-by-nc       <cc> by nc
""",
)

# Statements in German, French, Spanish, Italian, Portuguese and Dutch.
TRANSLATION_RULES = _parse_rules(
    0.85,
    r"""
    cc-by-nc-nd          <namensnennung> nicht ?kommerziell keine bearbeitung(en)?
    cc-by-nc-sa          <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
    cc-by-nc             <namensnennung> nicht ?kommerziell
    cc-by-sa             <namensnennung> weitergabe unter gleichen bedingungen
    mit                  unter der mit <lizenz>
    apache-2             apache <lizenz> (version )?2 0
    dl-de                <datenlizenz> deutschland
    all-rights-reserved  alle rechte <vorbehalten>
    cc-by-nc-nd          <attribution> pas d.utilisation commerciale pas de modification
    cc-by-nc             <attribution> pas d.utilisation commerciale
    cc-by-sa             <attribution> partage dans les mêmes conditions
    mit                  sous (la )?<licence> mit
    gpl                  <licence> publique générale gnu
    etalab               <licence> ouverte
    free-art             <licence> art libre
    all-rights-reserved  tous <droits> r[ée]serv[ée]s
    cc-by-nc             (atribución|reconocimiento) <nocomercial>
    cc-by-sa             (atribución|reconocimiento) <compartirigual>
    mit                  bajo (la )?<licencia> mit
    gpl                  <licencia> pública general (de )?gnu
    all-rights-reserved  todos los derechos <reservados>
    all-rights-reserved  todos os direitos <reservados>
    all-rights-reserved  tutti i diritti (sono )?<riservati>
    all-rights-reserved  alle rechten <voorbehouden>
""",
)

# Abbreviations, which also appear in text that only mentions a licence.
ABBREVIATION_RULES = _parse_rules(
    0.7,
    r"""
    cc-by-nc-nd    <cc> by (nc nd|nd nc)
    cc-by-nc-sa    <cc> by (nc sa|sa nc)
    cc-by-nd       <cc> by nd
    cc-by-sa       <cc> by sa
    cc-by          <cc> by ([1-4] [05]|licen[sc]ed?)
    cc0            <cc0>( 1 0)?
    agpl-3         <agpl> (version |v ?)?3( 0)?
    agpl-3         <agplv3|agpl3>
    lgpl-3         <lgpl> (version |v ?)?3( 0)?
    lgpl-3         <lgplv3|lgpl3>
    lgpl-2.1       <lgpl> (version |v ?)?2 1
    lgpl-2.1       <lgplv2|lgpl2> 1
    lgpl           under the (gnu )?<lgpl>
    gpl-3          <gpl> (version |v ?)?3( 0)?
    gpl-3          <gplv3|gpl3>
    gpl-2          <gpl> (version |v ?)?2( 0)?
    gpl-2          <gplv2|gpl2>
    gpl            under the (gnu )?<gpl>
    gfdl           <gfdl>
    mpl-2          <mpl> (version |v ?)?2 0
    epl-2          <epl> (version |v ?)?2 0
    eupl           <eupl>
    cddl           <cddl> (version |v ?)?1 [01]
    bsd-3-clause   <bsd> 3 clause
    bsd-2-clause   <bsd> 2 clause
    apache-2       licen[sc]e <apache> 2( 0)?
    mit            mit <license|licensed|licence>
    odbl           <odbl>
    wtfpl          <wtfpl>
    openrail       <openrail>
""",
)

# Notices that reserve or waive rights without naming a licence.
NOTICE_RULES = _parse_rules(
    0.6,
    r"""
    no-ai-training       not be used (for|to) <train|training> (any )?(ai|artificial intelligence|machine learning)
    no-ai-training       (rights|including) (for |to )?text and data <mining>
    no-ai-training       <noai|noimageai>
    non-commercial       for (personal (and )?)?<noncommercial> (use|purposes) only
    non-commercial       for (personal (and )?)?non <commercial> (use|purposes) only
    non-commercial       <commercial> use is (strictly )?(prohibited|forbidden|not permitted|not allowed)
    proprietary          <proprietary> and confidential
    proprietary          confidential and <proprietary>
    proprietary          <unauthorized|unauthorised> (copying|reproduction|distribution) (\S+ ){0,8}?prohibited
    proprietary          end user <license|licence> agreement
    all-rights-reserved  all rights <reserved>
    all-rights-reserved  no part of this \S+ may be <reproduced>
    all-rights-reserved  may not be published broadcast rewritten or <redistributed>
    all-rights-reserved  <reprinted|reproduced> (with|by) (kind )?permission
    cc                   some rights <reserved>
    public-domain        no rights <reserved>
    public-domain        (released|placed|dedicated|put) (in|into|to) the public <domain>
    public-domain        (is|are) in the public <domain>
    public-domain        public <domain> mark
    public-domain        no known <copyright> restrictions
""",
)

# A copyright notice alone identifies the rights holder, but not the permitted uses.
COPYRIGHT_RULES = _parse_rules(
    0.3,
    r"""
    copyright  crown <copyright>
    copyright  <copyright> (c |© ?)?(19|20)\d\d
""",
)

RULES = (
    NEGATION_RULES
    + TAG_RULES
    + URL_RULES
    + LICENSE_TEXT_RULES
    + NAME_RULES
    + BASE_PHRASE_RULES
    + TRANSLATION_RULES
    + ABBREVIATION_RULES
    + NOTICE_RULES
    + COPYRIGHT_RULES
)
