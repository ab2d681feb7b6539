-- One interval per span: least start, greatest end, number of lines.
{{spans}}
