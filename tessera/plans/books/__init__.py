"""Word-frequency jobs over lines of plain-text books."""
