"""A 13-row extract with hand-checked results (made-up sales for the tests).

It covers quoted commas and quotes; empty, null, unspaced and space-led
postcodes; unknown type and tenure codes; a repeated id; a second year; a
missing month; means ending in .5; and prices on both sides of 1,000 and
1,200,000.
"""

GOLDEN_CSV = '''"{T01}","100000","2026-01-05 00:00","AB1 2CD","D","N","F","1","","HIGH ST","","ALTON","NORTH","EASTSHIRE","A","A"
"{T02}","200000","2026-01-20 00:00","AB1 3EF","D","N","F","2","","HIGH ST","","ALTON","NORTH","EASTSHIRE","A","A"
"{T03}","300000","2026-02-03 00:00","AB1 4GH","D","Y","F","MILL, THE","","LOW RD","","ALTON","NORTH","EASTSHIRE","A","A"
"{T04}","1200000","2026-02-14 00:00","AB2 1AA","D","N","L","THE ""OLD"" BARN","","LOW RD","","ALTON","NORTH","EASTSHIRE","A","A"
"{T05}","150000","2026-01-09 00:00","CD3 5JK","F","N","L","5","FLAT 1","MILL LN","","BREN","SOUTH","EASTSHIRE","A","A"
"{T06}","180001","2026-04-01 00:00","CD3 5JK","F","Y","L","5","FLAT 2","MILL LN","","BREN","SOUTH","EASTSHIRE","A","A"
"{T07}","1000","2026-04-11 00:00","CD35JK","T","N","F","7","","MILL LN","","BREN","SOUTH","EASTSHIRE","B","A"
"{T08}","1001","2026-04-12 00:00","","T","N","F","8","","MILL LN","","BREN","SOUTH","EASTSHIRE","B","A"
"{T09}","250000","2025-01-15 00:00","EF4 6LM","S","N","F","9","","PARK AVE","","CORBY","WEST","WESTSHIRE","A","A"
"{T10}","250000","2026-02-15 00:00","EF4 6LM","S","Y","F","10","","PARK AVE","","CORBY","WEST","WESTSHIRE","A","C"
"{T10}","1200001","2026-02-15 00:00","EF4 6LM","S","N","F","10","","PARK AVE","","CORBY","WEST","WESTSHIRE","A","D"
"{T12}","9000000","2026-04-30 00:00",,"O","N","U","UNIT 1","","DOCK RD","","CORBY","WEST","WESTSHIRE","B","A"
"{T13}","20000","2026-01-31 00:00"," EF4 7NP","X","Y","F","13","","DOCK RD","","CORBY","WEST","WESTSHIRE","B","A"
'''


def write_golden(tmp_path) -> str:
    path = tmp_path / "extract.csv"
    path.write_text(GOLDEN_CSV)
    return str(path)
