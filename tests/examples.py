"""Two small synthetic datasets with manually calculated expected reports."""

# Covers both sides of the threshold, a thousands separator, a duplicate row, a site in both segments, a site in two
# marketplaces, an unknown product, an unparseable amount, a missing site and a missing marketplace.
RENTALS_CSV = b"""MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month
East,1,P1,25
East,1,P2,30
East,1,Q1,"1,200"
East,2,P1,40
East,2,P1,40
East,2,P2,55.5
East,2,Q1,24.99
East,3,ZZ,100
East,3,Q2,$50
West,4,Q1,26
West,4,Q1,26
West,4,Q1,26
West,4,Q2,26
West,4,Q2,26
West,4,Q2,26
West,1,P1,99
West,,P1,80
NA,5,P1,80
"""
SEGMENTS_CSV = b"Product Code,Segment\nP1,Seg 1-3\nP2,Seg 1-3\nQ1,Seg 4-6\nQ2,Seg 4-6\n"
RENTAL_HEADER = ("MARKET_PLACE", "Category", "Seg_1_3", "Seg_4_6", "Grand_Total")
RENTAL_ROWS = [
    ("East", "1-2", 1, 1, 2),
    ("East", "3-5", 1, 0, 1),
    ("East", "Total", 2, 1, 3),
    ("West", "1-2", 1, 0, 1),
    ("West", "6 or more", 0, 1, 1),
    ("West", "Total", 1, 1, 2),
    ("Grand Total", "Total", 3, 2, 5),
]

# Covers every band boundary, both gaps between bands, a repeated patient, a missing patient, an unknown age range,
# an unparseable amount and a missing province.
BILLS_CSV = b"""PatientID,Province,Hospital,AgeRangeID,BillAmount
1,Coast,H1,1,"1,000"
1,Coast,H1,1,5000
2,Coast,H1,2,5000.5
3,Coast,H2,3,5001
4,Coast,H2,2,999.99
5,Uplands,H3,2,9999
6,Uplands,H3,3,9999.5
7,Uplands,H3,1,"12,500"
,Uplands,H3,2,2000
8,Uplands,H3,10,3000
9,Uplands,H3,1,pending
10,,H4,1,4000
"""
AGE_RANGES_CSV = b"AgeRangeID,AgeRangeLabel\n1,Child\n2,Adult\n3,Elderly\n"
BILLING_HEADER = (
    "Province",
    "Bill_Amt_Cat",
    "Adult",
    "Child",
    "Elderly",
    "Grand_Total",
)
BILLING_ROWS = [
    ("Coast", "1.0-5k", 0, 2, 0, 2),
    ("Coast", "2.5k-10k", 0, 0, 1, 1),
    ("Coast", "3.10k +", 1, 0, 0, 1),
    ("Coast", "Total", 1, 2, 1, 4),
    ("Uplands", "1.0-5k", 1, 0, 0, 1),
    ("Uplands", "2.5k-10k", 1, 0, 0, 1),
    ("Uplands", "3.10k +", 0, 1, 1, 2),
    ("Uplands", "Total", 2, 1, 1, 4),
    ("Grand Total", "Total", 3, 3, 2, 8),
]

CSV_FILES = {
    "rentals.csv": RENTALS_CSV,
    "segments.csv": SEGMENTS_CSV,
    "bills.csv": BILLS_CSV,
    "ages.csv": AGE_RANGES_CSV,
}
INPUT_FILES = {
    "rental": ["rentals.csv", "segments.csv"],
    "billing": ["bills.csv", "ages.csv"],
}
EXPECTED_REPORTS = {
    "rental": (RENTAL_HEADER, RENTAL_ROWS),
    "billing": (BILLING_HEADER, BILLING_ROWS),
}


def add_row_numbers(rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]
