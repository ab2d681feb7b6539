-- Out events joined to the first in event of their token.
{{parking_matches}}
