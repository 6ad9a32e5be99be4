"""A small set of CSV source files. All data is synthetic, including one malformed line."""

from pathlib import Path

SALES_FILE = "source_crm/sales_details.csv"
FILES = {
    "source_crm/cust_info.csv": [
        "1,CN1, Ada,Lund,S,F,2020-01-01",
        "2,CN2,Bo,Eck,M,,2021-01-01",
    ],
    "source_crm/prd_info.csv": ["10,SH-TE-T-1,Tent,40,M ,2020-01-01,"],
    SALES_FILE: [
        "SO1,T-1,1,20240105,20240107,20240120,200,2,100",
        "SO2,T-1,2,20240301,20240201,20240320,,1,100",
        "SO3,T-1,2,20240301,20240302,20240320,many,1,100",
    ],
    "source_erp/CUST_AZ12.csv": ["NASCN1,1990-05-05,Female"],
    "source_erp/LOC_A101.csv": ["CN-1,DE", "CN-2,US"],
    "source_erp/PX_CAT_G1V2.csv": ["SH_TE,Shelter,Tents,Yes"],
}


def write_delivery(output_dir: Path, files: dict[str, list[str]] = FILES) -> str:
    """Write files in the source systems' format: header, CRLF line endings, no trailing newline."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes("\r\n".join(["HEADER", *lines]).encode())
    return str(output_dir)
