"""A synthetic archive that is small enough to check by hand."""

from pathlib import Path

from tests.builders import write_lines

FILES = {
    "stations": [
        "NZT00000001 -40.0000  179.5000   12.5    ALPHA BAY                      GSN     90001",
        "NZT00000002 -41.0000  179.5000    3.0    BRAVO HILL",
        "NZT00000003 -41.0000  179.5000    3.0    BRAVO HILL TWIN",
        "UST00000004  35.2500 -100.7500  810.0 TX CHARLIE, NORTH                 GSN HCN 70004",
        "UST00000005  36.0000 -101.0000  900.0 ZZ DELTA                              CRN",
        "XXT00000006  51.0000   -0.5000   -2.0    ECHO",
    ],
    "countries": [
        "NZ New Zealand",
        "US United States",
        "AQ Atoll One [United States]  ",
        "GQ Atoll Two [United States}",
    ],
    "states": ["TX TEXAS", "WY WYOMING"],
    "inventory": [
        "NZT00000001 -40.0000  179.5000 PRCP 1990 2001",
        "NZT00000001 -40.0000  179.5000 SNOW 1995 1999",
        "NZT00000001 -40.0000  179.5000 SNWD 1995 1999",
        "NZT00000001 -40.0000  179.5000 TMAX 1990 2001",
        "NZT00000001 -40.0000  179.5000 TMIN 1990 2001",
        "NZT00000001 -40.0000  179.5000 TAVG 1998 2001",
        "NZT00000002 -41.0000  179.5000 PRCP 2000 2000",
        "NZT00000002 -41.0000  179.5000 PRCP 2000 2000",
        "UST00000004  35.2500 -100.7500 AWND 1980 1985",
    ],
    "daily/2000.csv.gz": [
        "NZT00000001,20000101,TMAX,210,,,S,0900",
        "NZT00000001,20000101,TMAX,210,,,S,0900",
        "NZT00000001,20000101,TMIN,-15,,,S,",
        "NZT00000001,20000229,PRCP,10,,,S,",
        "NZT00000001,20000229,PRCP,10,,,S,",
        "NZT00000001,20000229,PRCP,10,,,G,",
        "NZT00000002,20000301,PRCP,40,,X,S,",
        "UST00000004,20000301,TMAX,305,,,S,0700",
    ],
    "daily/2001.csv.gz": [
        "NZT00000001,20010105,TMIN,80,,,S,",
        "NZT00000001,20010105,TAVG,120,,,S,",
        "UST00000004,20010105,PRCP,0,T,,S,2400",
        "UST00000004,20010106,PRCP,,,,S,",
        "QQT00000009,20010106,SNOW,25,,,S,",
    ],
}


def write_tiny_archive(archive_dir: Path) -> str:
    """Write the archive files and return the directory path."""
    for relative_path, lines in FILES.items():
        write_lines(archive_dir / relative_path, lines)
    return str(archive_dir)
