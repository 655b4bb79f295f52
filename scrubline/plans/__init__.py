"""Compositions: the audited cleaning session, the standard recipe and the
end-to-end report run."""
