WITH /*SHEET*/
SELECT source_file, header_row, accepted,
       list_filter(['Fecha', 'Tipo', 'Punto de Venta', 'Número Desde', 'Denominación Receptor',
                    'Nro. Doc. Receptor', 'Imp. Total'],
                   lambda c: names IS NULL OR NOT list_contains(names, c)) AS missing
FROM header_names
