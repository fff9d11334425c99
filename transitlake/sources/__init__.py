"""Reading and writing Bronze, Silver and Gold data."""
