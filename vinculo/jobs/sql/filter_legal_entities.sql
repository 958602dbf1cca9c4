SELECT * FROM infractions WHERE enquadramento_juridico = 'CNPJ'
