"""Character-by-character CSV parser used as a reference implementation in tests."""


def parse_records_by_header(text, columns):
    """Return the records with fields ordered by ``columns``, or None if the CSV is malformed."""
    rows = _parse_csv_rows(text.removeprefix("\ufeff"))
    if not rows or len(set(map(len, rows))) > 1:
        return None
    header, *records = rows
    if any(header.count(name) != 1 for name in columns):
        return None
    return [
        tuple(record[header.index(name)] or None for name in columns)
        for record in records
    ]


def _parse_csv_rows(text):
    rows = []
    row = [""]
    state = "start"
    was_quoted = False
    for char, next_char in zip(text + "\n", text[1:] + "\n\n"):
        if state == "quoted":
            state = "closed" if char == '"' else state
            row[-1] += char * (char != '"')
        elif char == '"' and state != "bare":
            row[-1] += char * (state == "closed")
            state, was_quoted = "quoted", True
        elif char == ",":
            row, state = [*row, ""], "start"
        elif char == "\n":
            if was_quoted or len(row) > 1 or row[0].strip(" \t"):
                rows.append(row)
            row, state, was_quoted = [""], "start", False
        elif char + next_char != "\r\n":
            if state == "closed":
                return None
            row[-1], state = row[-1] + char, "bare"
    return None if state == "quoted" else rows
