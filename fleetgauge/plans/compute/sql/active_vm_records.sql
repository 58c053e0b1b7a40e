SELECT vmuuid, esxihost AS fullname FROM vm_inv WHERE isactive = 1
