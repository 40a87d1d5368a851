"""Small synthetic samples of all eight raw input files, for use in tests."""

from pathlib import Path

ARRIVALS_HEADER = "cicid,i94res,i94port,arrdate,i94mode,i94addr,depdate,i94bir,i94visa,gender,biryear,visatype\n"
RAW_FILES = {
    "immigration_data_sample.csv": ARRIVALS_HEADER
    + """\
1.0,101.0,AAA,20546.5,1.0,OH,20550.0,30.0,2.0,F,1986.0,LA
1.0,101.0,AAA,20546.5,1.0,OH,20550.0,30.0,2.0,F,1986.0,LA
2.0,999.0,BBB,-1.0,2.5,,,,,,,
,,,,,,,,,,,
""",
    "uscountry.csv": 'code,i94ctry\n101,"Land, North"\n101,Zed\n',
    "usport.csv": 'id,port\nAAA,"ALDER ""OLD"", OH"\n',
    "usstate.csv": "code,state\nOH,Ohio\n,Nowhere\n",
    "GlobalLandTemperaturesByCity.csv": """\
dt,AverageTemperature,City,Country,Latitude,Longitude
1850-01-01,,Alder,United States,40.00N,90.00W
2012-01-01,2.0,Alder,United States,40.00N,90.00W
2012-02-01,,Alder,United States,40.00N,90.00W
2012-07-01,25.0,Alder,United States,40.00N,90.00W
2012-07-01,30.0,Acorn,United States,33.00N,97.00W
2012-07-01,18.0,Birch,Canada,50.00N,97.00W
2012-07-01,19.0,Cedar,united states,41.00N,80.00W
2012-7,7.0,Alder,United States,40.00N,90.00W
""",
    "us-cities-demographics.csv": (
        "City;State;Median Age;Male Population;Female Population;Total Population;"
        "Foreign-born;Average Household Size;State Code;Race;Count\n"
        """\
Alder;Ohio;35.5;100;110;210;20;2.5;OH;White;100
Alder;Ohio;35.5;100;110;999;20;2.5;OH;White;20
Alder;Ohio;35.5;100;110;210;20;2.5;OH;Black or African-American;40
Alder;Ohio;35.5;100;110;210;20;2.5;OH;Asian;15
Alder;Ohio;35.5;100;110;210;20;2.5;OH;Hispanic or Latino;30
Alder;Ohio;35.5;100;110;210;20;2.5;OH;American Indian and Alaska Native;5
Birch;Iowa;29.0;30;31;61;4;3.0;IA;Other;61
Alder;Iowa;40.0;;;80;;;IA;Asian;8
"""
    ),
    "airport-codes_csv.csv": "ident,continent\nK1,NA\n",
    "orders.csv": "id,total\n1,2.5\n",
    "notes.txt": "Not a table.\n",
}


def write_raw_files(output_dir: Path) -> Path:
    """Write the sample raw files to a new directory and return its path."""
    output_dir.mkdir()
    for name, content in RAW_FILES.items():
        (output_dir / name).write_text(content, encoding="utf-8")
    return output_dir
