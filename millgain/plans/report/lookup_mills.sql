SELECT a.*, m.label, m.tag FROM recom_implemented a JOIN mills m USING (n_molino)
