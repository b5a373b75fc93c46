SELECT * FROM product_sale SEMI JOIN reduced_vat_names USING (name)
