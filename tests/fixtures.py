"""Small invented exports used by the tests. Every person, address, merchant
and title in them is made up for the tests."""

CALENDAR = "\r\n".join([
    "BEGIN:VCALENDAR",
    "BEGIN:VEVENT",
    "SUMMARY:ECE 101 - LEC 001",
    "DTSTART;TZID=America/Toronto:20240304T093000",
    "DTEND;TZID=America/Toronto:20240304T102000",
    "RRULE:FREQ=WEEKLY;BYDAY=MO;COUNT=3",
    "BEGIN:VALARM",
    "SUMMARY:reminder",
    "TRIGGER:-PT10M",
    "END:VALARM",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:math 117 tut",
    "DTSTART:20240305T150000Z",
    "DTEND:20240305T160000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:math 117 lab",
    "DTSTART:20240305T150000Z",
    "DTEND:20240305T180000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:PSYCH 256 - LEC",
    "DTSTART:20240306T150000Z",
    "DTEND:20240306T160000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:Lunch",
    "DTSTART:20240307T170000Z",
    "DTEND:20240307T180000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:ECE 101 - T",
    " ST",
    "DTSTART:20240322T140000Z",
    "DTEND:20240322T160000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:Reading Week",
    "DTSTART;VALUE=DATE:20240219",
    "DTEND;VALUE=DATE:20240224",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "DTSTART:20240308T170000Z",
    "DTEND:20240308T180000Z",
    "END:VEVENT",
    "BEGIN:VEVENT",
    "SUMMARY:ECE 105 - LEC",
    "DTSTART:20240308T170000Z",
    "END:VEVENT",
    "END:VCALENDAR",
    "",
])

PERIODS = [
    ("2024W", 1, "class", "2024-01-08", "2024-03-18"),
    ("2024W", 1, "exam", "2024-03-21", "2024-03-31"),
    ("2024S", 0, "coop", "2024-05-01", "2024-08-23"),
    ("2024F", 2, "class", "2024-09-09", "2024-11-18"),
]

TRANSCRIPT = [
    ("2024W", "ECE 101", 80.0, 1),
    ("2024W", "MATH 117", 90.0, 1),
    ("2024W", "PD 1", 50.0, 0),
    ("2024F", "ECE 101", 70.0, 1),
]


def mbox(messages):
    out = []
    for date, sender, subject in messages:
        out.append(f"From {sender} Thu Jan  1 00:00:00 2024")
        out.append(f"Date: {date}")
        out.append(f"From: {sender}")
        if subject is not None:
            out.append(f"Subject: {subject}")
        out.append("")
        out.append("body text")
        out.append("")
    return "\n".join(out)


MAILBOX_1 = mbox([("Tue, 6 Feb 2024 10:00:00 -0500 (EST)", "a@example.com", "uW Pick Interview Slot")])
MAILBOX_2 = mbox([
    ("Tue, 6 Feb 2024 15:00:00 +0000", "b@example.com", "uW Pick Interview Slot"),
    ("Wed, 7 Feb 2024 15:00:00 +0000", "a@example.com", "uw pick interview slot"),
    ("Thu, 8 Feb 2024 15:00:00 +0000", "c@example.com", "=?utf-8?q?Caf=C3=A9_hours?="),
])
MAILBOX_3 = mbox([("Mon, 3 Jun 2024 15:00:00 +0000", "a@example.com", "uW Pick Interview Slot")])

LEDGER = "\n".join([
    "Ledger export",
    "#Account\tAccount ID\tAccount Type\tCurrency\tStart Balance\t",
    "Main Checking\t1\tBANK\tCAD\t0.00",
    "Date\tTax Date\tEntered\tCheck\tDescription\tStatus\tAccount\tMemo\tAmount\t",
    "2024-01-08\t-\t-\t-\tSTARBUCKS 12\t-\tMain Checking\t-\t-4.50\t",
    "-\t-\t-\t-\tSTARBUCKS 12\t-\tPersonal:Dining\t-\t4.50\t",
    "2024-01-09\t-\t-\t-\tCard payment\t-\tMain Checking\t-\t-100.00\t",
    "-\t-\t-\t-\tCard payment\t-\tMy Visa\t-\t100.00\t",
    "2024-01-10\t-\t-\t-\tMARKET\t-\tMain Checking\t-\t-30.00\t",
    "-\t-\t-\t-\tMARKET\t-\tHousehold\t-\t10.00\t",
    "-\t-\t-\t-\tMARKET\t-\tGroceries\t-\t20.00\t",
    "#Account\tAccount ID\tAccount Type\tCurrency\tStart Balance\t",
    "My Visa\t2\tCREDIT\tCAD\t0.00",
    "Date\tTax Date\tEntered\tCheck\tDescription\tStatus\tAccount\tMemo\tAmount\t",
    "2024-01-15\t-\t-\t-\tCoffee refund\t-\tMy Visa\t-\t2.00\t",
    "-\t-\t-\t-\tCoffee refund\t-\tPersonal:Dining\t-\t-2.00\t",
    "2024-04-10\t-\t-\t-\tCOFFEE BAR\t-\tMy Visa\t-\t-3.00\t",
    "-\t-\t-\t-\tCOFFEE BAR\t-\tPersonal:Dining\t-\t3.00\t",
    "#Account\tAccount ID\tAccount Type\tCurrency\tStart Balance\t",
    "Savings\t3\tBANK\tCAD\t0.00",
    "Date\tTax Date\tEntered\tCheck\tDescription\tStatus\tAccount\tMemo\tAmount\t",
    "2024-01-31\t-\t-\t-\tInterest\t-\tSavings\t-\t1.00\t",
    "-\t-\t-\t-\tInterest\t-\tIncome\t-\t-1.00\t",
    "",
])


def card_page(rows, title="Transactions"):
    cells = "".join(
        "<tr>" + "".join(f"<td> {c} </td>" for c in r) + "</tr>\n" for r in rows)
    return (f'<!DOCTYPE html><html><head><meta charset="utf-8"><title>{title}</title></head><body>\n'
            '<table class="table"><tr><th>Balance</th></tr><tr><td>$1.00</td></tr></table>\n'
            '<table class="table table-striped ow-table-responsive">\n'
            "<tr><th>Date</th><th>Amount</th><th>Balance</th><th>Units</th><th>Memo</th>"
            "<th>Terminal</th></tr>\n" + cells + "</table></body></html>")


CARD_ROWS = [
    ("01/09/2024 8:05:00 AM", "$-1.80", "$1.00", "0", "PURCHASE", "TH-SLC"),
    ("01/10/2024 1:00:00 PM", "$-0.50", "$1.00", "0", "PURCHASE", "UPRINT"),
    ("01/11/2024 1:00:00 PM", "$50.00", "$1.00", "0", "PREPAYMENT", "WEB"),
    ("01/12/2024 1:00:00 PM", "$-7.25", "$1.00", "0", "PURCHASE", "CAFETERIA &amp; GRILL"),
]

VIEW_TITLES = [
    "Quiet Harbor",
    'Orbit: Season 2: &quot;Dawn&quot;',
    "Orbit: Next: Season 1: Pilot",
    "Night Run: Chapter 2",
    "Season of Rain",
    "A: B: C: D",
]


def viewing_page(titles, date="2/9/24", title="Netflix"):
    items = "".join(
        f'<li class="retableRow"><div class="col date">{date}</div><div class="col title">'
        f'<a href="/title/{100 + i}">{t}</a></div></li>\n' for i, t in enumerate(titles))
    return (f"<html><head><title>{title}</title></head><body><ul>\n{items}</ul></body></html>")


HISTORY = "\n".join([
    "dtVisit,sUrl,sTitle,sBrowser,nVisitCount",
    "2024-02-11 20:00:00,https://hbonow.example/episode:E1,Dragons,Firefox,1",
    "2024-02-10 20:00:00,https://hbonow.example/episode:E1,Dragons,Firefox,1",
    '2024-02-12 20:00:00,https://hbonow.example/feature:F1,"Quiet, Harbor",Chrome,2',
    "",
])

# Pings of the location fixture: (timestampMs, latitudeE7, longitudeE7, accuracy).
PINGS = [
    ("1709562600000", 434745120, -805440760, 20),
    ("1710170400000", 434746120, -805440760, 20),
    ("1710590400000", 436500000, -793800000, 10),
    ("1710594000000", 436500000, -793800000, 10),
    ("1710612000000", 437000000, -794000000, 10),
    ("1710676800000", 436500000, -793800000, 10),
]

PLACES = [
    ("home-a", 43.65, -79.38, 200.0),
    ("home-b", 43.70, -79.40, 200.0),
    ("gym", 43.651, -79.38, 200.0),
]
